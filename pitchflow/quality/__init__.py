"""Data quality checks. Each returns a DataFrame of metrics or violations for the input table."""
