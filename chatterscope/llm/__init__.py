"""Operators that prepare a document corpus as training data for language models.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns. Those that return the
input rows preserve all other columns, overwriting any that share a name with an output column. Nothing else in the
library imports this package.
"""
