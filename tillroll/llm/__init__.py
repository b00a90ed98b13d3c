"""Operators that turn a table of raw documents into training data for language models.

See ``README.md`` in this directory for details. Nothing else in the library depends on this package.
"""
