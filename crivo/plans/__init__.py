"""Batch jobs and analyses, with one package per domain.

Jobs take paths, and analyses take and return DataFrames. Each package's ``queries`` module
connects them to an archive directory, as functions of ``(spark, archive)``. Its ``sql`` module
contains the equivalent DuckDB queries, which the tests use as reference implementations.
"""
