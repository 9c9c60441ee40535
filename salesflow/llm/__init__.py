"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator: it takes DataFrames with the columns named in its docstring, ignores any
other columns, and returns a DataFrame.  ``jobs`` applies the operators to whole tables of a folder.
"""
