"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to whole tables.  Nothing outside this subpackage imports it.
"""
