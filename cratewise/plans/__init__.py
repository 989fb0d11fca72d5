"""Batch jobs, grouped by subject area.

Each job takes a SparkSession, a data directory and keyword options, and returns a DataFrame.
A ``.sql`` file named after a job holds the equivalent DuckDB query; the tests compare their results.
"""
