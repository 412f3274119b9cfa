"""Operators that prepare text, page and embedding tables for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
landed table.  Nothing else in the package depends on this subpackage.
"""
