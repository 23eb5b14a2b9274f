"""Built-in queries over a dataset directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a temporary warehouse and return the data read back from it. Most queries
have a `.sql` file of the same name alongside them, with an independent DuckDB reference implementation.
"""
