"""Predefined queries over a folder of input tables, each a function of ``(spark, data_dir)``.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as reference implementations.
"""
