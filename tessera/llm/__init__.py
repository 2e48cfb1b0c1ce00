"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame or a column expression; the ``run_*`` functions apply
one operator to the tables of a folder. Nothing outside this package imports it.
"""
