"""Operators that prepare text corpora for training language models.

Every operator takes plain DataFrames and returns one; nothing else in the
library imports this package.
"""
