"""Operators and a pipeline that prepare text corpora for language-model training.

Every module works on DataFrames of documents. ``queries`` applies the operators to the
tables of a data folder; nothing else in the library imports this subpackage.
"""
