"""Batch jobs, with one package per domain.

In each package, the topic modules contain DataFrame transformations, ``jobs`` holds the entry points that
handle I/O, and ``sql`` provides equivalent DuckDB reference queries that the tests compare against.
"""
