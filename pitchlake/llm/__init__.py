"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and works on whole tables and whole
texts. Nothing else in the library imports this package.
"""
