"""Predefined queries that run with default settings on a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
warehouse under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL
queries, which the tests use as reference implementations.
"""
