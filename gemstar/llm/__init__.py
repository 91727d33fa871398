"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`gemstar.llm.jobs` applies
them to the tables of a data folder.  Nothing else in the library needs this
subpackage.
"""
