"""Operators that turn a corpus into training data for language models.

The rest of the library does not depend on this package. Its entry points are in ``jobs``.
"""
