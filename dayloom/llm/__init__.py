"""Operators that turn a raw corpus into training data for language models.

Each operator takes DataFrames and the names of its input columns. All other columns are ignored,
regardless of their names. Nothing else in the library imports this package.
"""
