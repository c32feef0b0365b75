"""Entry points that run each operator and job against the tables in a data directory.

Each function takes `(spark, data_dir)` and returns a DataFrame. Jobs write to a new scratch path
in the shared directory and never modify their input. Where a result can be expressed in SQL, a
constant next to the function holds a DuckDB reference query, written for clarity rather than
scale. The tests compare the two results.
"""
