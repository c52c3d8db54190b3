"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame. They
read the columns they are told to and ignore all others, so extra columns of
any name are harmless. Nothing else in the library imports this package.
"""
