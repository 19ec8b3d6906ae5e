"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output (a topic, lake or model) use a new scratch directory, then read the output back
and return it. The ``.sql`` files next to the queries are their DuckDB equivalents; see ``statements``.
"""
