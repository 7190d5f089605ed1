"""Predefined jobs: functions that take a SparkSession and a data directory and return a result.

Each job applies the library's operators to the tables in that directory. Jobs that write data use a
new workspace under ``spark.checkpoint.dir`` and read their result back from it. The ``.sql`` file
with the same name as a job holds the equivalent DuckDB query, and the tests compare the two.
"""
