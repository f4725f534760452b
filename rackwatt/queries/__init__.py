"""Predefined queries. Each takes a Spark session and a directory containing the input tables as ``<table>.parquet``.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir`` and return the stored result.
Where a query can be expressed in SQL, the adjacent ``_sql`` module holds its DuckDB equivalent.
"""
