"""Predefined queries over a retailer's data directory of named Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that run a job write its output
to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent DuckDB
SQL, which the tests use to compute the expected results.
"""
