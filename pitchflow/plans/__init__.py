"""Batch jobs that chain operators and write the results to a warehouse. All jobs are safe to rerun."""
