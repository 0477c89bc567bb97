"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that run a job give it a new directory under ``spark.checkpoint.dir``. Queries expressible in
SQL have a DuckDB reference statement of the same name alongside them, and the tests compare the results.
"""
