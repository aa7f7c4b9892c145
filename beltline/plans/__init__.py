"""Predefined queries, each taking a SparkSession and the directory of input tables.

Each query module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used by the tests.
"""
