"""Batch jobs, grouped by domain. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write files also take ``output_dir``. The ``*_sql`` modules contain the equivalent DuckDB SQL queries.
"""
