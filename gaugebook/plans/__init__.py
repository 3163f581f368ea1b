"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by the named jobs that apply them to a
directory of tables. Each package's ``sql`` module provides equivalent DuckDB queries, which the
tests use as an independent reference implementation.
"""
