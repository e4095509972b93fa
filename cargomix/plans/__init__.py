"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Each ``*_sql`` module
holds independent DuckDB SQL reference implementations of its sibling's queries, used in tests.
"""
