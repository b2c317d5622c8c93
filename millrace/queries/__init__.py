"""Queries that run each job end to end on a directory of Parquet tables.

A query is a function of ``(spark, data_dir)``. If its job reads CSV, JSON or text files, the
query first exports the table's rows, unchanged, in that format. It then runs the job in a new
scratch directory in the shared workspace and returns the job's output.

Each module has a companion ``*_sql`` module with DuckDB reference queries used by the tests.
"""
