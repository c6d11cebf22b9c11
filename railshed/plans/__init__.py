"""End-to-end jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new path under the shared
checkpoint directory. Each module has a companion ``*_sql`` module with the equivalent DuckDB
queries, which the tests use as reference implementations.
"""
