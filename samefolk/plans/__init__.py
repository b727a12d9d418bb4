"""Batch jobs. Each takes a SparkSession and a data directory, writes any outputs, and returns a DataFrame.

Each module has a ``*_sql`` counterpart with a reference implementation in DuckDB SQL; the tests compare the two.
"""
