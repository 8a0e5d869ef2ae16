"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. ``queries`` applies each one to
a folder of tables. Nothing else in the library imports this subpackage.
"""
