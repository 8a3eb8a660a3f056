"""Named queries: each takes a SparkSession and the input data directory, and returns a DataFrame.

Each ``x_sql`` module provides DuckDB SQL reference implementations of the queries in module ``x``.
The tests compare the results of the two.
"""
