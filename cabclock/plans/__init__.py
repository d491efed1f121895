"""Predefined queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Queries that run a batch or streaming job write its output to a scratch directory and return the
published table. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
