"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The tables are described in `moodmill.sources.tables`. Queries that write output accept a path and
default to a new directory in shared scratch storage. Where a query can be expressed in SQL, a sibling
``*_sql`` module holds the equivalent DuckDB statement, and the tests compare the two results.
"""
