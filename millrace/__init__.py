"""Batch and streaming data jobs for Apache Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transforms and
``sources`` the readers and writers. ``plans`` and ``streaming`` compose them into batch and
streaming jobs, ``jobs`` registers those with the CLI, and ``queries`` runs each end to end on
a directory of Parquet tables.
"""

__version__ = "0.1.0"
