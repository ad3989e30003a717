"""Predefined queries over a `DataFolder`. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its outputs to a scratch folder and read them back as the result.
Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent,
over views named after the tables. The tests validate each query against this reference SQL.
"""
