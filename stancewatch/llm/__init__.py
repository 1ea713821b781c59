"""Preparation of text corpora for language-model training.

Each module is one operator over DataFrames; ``queries`` applies the operators
to the tables of a folder.  Nothing else in the library depends on this
subpackage.
"""
