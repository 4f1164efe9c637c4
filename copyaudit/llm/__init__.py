"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames and column names, and
returns a DataFrame keyed by the caller's row id. ``queries`` applies the
operators to the tables of a corpus folder.
"""
