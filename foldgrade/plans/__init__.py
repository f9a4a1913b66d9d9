"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``.
"""
