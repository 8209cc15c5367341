"""Batch jobs. Each takes a SparkSession and a source directory and returns its main result as a DataFrame.

Jobs that also write exports or reports take an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
