"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each job module has a companion ``*_sql`` module with equivalent DuckDB reference queries.
The tests compare their results.
"""
