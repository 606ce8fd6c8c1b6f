"""Predefined plans over a directory of input tables; each is a function of ``(spark, data_dir)``.

A plan passes the tables to an operator or a job. Input tables are never modified: a plan that
writes uses a new path in the cluster's shared directory and returns the data read back from it.
The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
