"""Operators that prepare text for language model training. No other part of the library depends on them.

A *documents* table has an integer `doc_id` column and a `text` column. Each row is one document: ids may be
duplicated or null, and null text is treated as empty. Operators that return their input rows preserve the other
columns and overwrite any that share a name with an output column.
"""
