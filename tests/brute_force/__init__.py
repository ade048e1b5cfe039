"""Brute-force reference implementations of the queries, using the Python standard library instead of Spark."""
