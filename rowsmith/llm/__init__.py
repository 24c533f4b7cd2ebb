"""Operators that prepare text for language-model training.

Each module holds one operator, as functions from DataFrames to a DataFrame, and the query that
applies it to a whole table. Nothing else in the library imports this package.
"""
