"""Structured Streaming jobs that incrementally update warehouse tables from the feeds.

Rows may arrive out of order, duplicated and in arbitrary micro-batches. Checkpoints are stored in the
warehouse and each batch is applied exactly once, so an interrupted job can be restarted safely.
"""
