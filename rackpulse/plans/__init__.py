"""Batch jobs and queries, grouped by use case.

Each module provides reusable functions that take DataFrames or paths, and queries with the signature
`name(spark, archive)` that apply them to an archive directory.
"""
