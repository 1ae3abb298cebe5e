"""Batch jobs, organized into one package per domain.

In each package, the job modules operate on DataFrames and stores, ``queries`` runs them against a
data directory, and ``duckdb_sql`` provides independent reference queries for the tests.
"""
