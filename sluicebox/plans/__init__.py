"""Pipeline jobs, organized into one package per domain.

In each package, the job modules take DataFrames, paths and table names. ``queries`` runs them on a
dataset of Parquet tables, using a scratch workspace by default. ``sql`` provides independent DuckDB
SQL reference implementations that the tests compare results against.
"""
