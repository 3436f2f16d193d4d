"""Predefined queries over a directory of fleet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Each query module has a matching ``*_sql`` module with
independent DuckDB reference queries, which the tests use to verify the results.
"""
