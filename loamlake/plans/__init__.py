"""Predefined queries over a snapshot folder. Each takes `(spark, folder)` and returns a DataFrame.

Queries that run a job or a stream never modify the snapshot. They copy their inputs to a new store in the shared
folder, run against that store, and read the result back from the output tables.

Each query that can be expressed in SQL has a file of the same name alongside it. The SQL is written for DuckDB,
independently of the Spark code, and the tests compare the two results.
"""
