"""Operators that prepare text corpora for language-model training.

Each module holds one operator and a ``..._table`` function that applies it to
a folder of Parquet tables.  Nothing else in the library imports this package.
"""
