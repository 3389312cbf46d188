"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames, and one query that applies
it to the tables of a folder. Nothing else in the library imports this package.
"""
