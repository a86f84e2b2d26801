"""Operators that prepare text for training language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Operators select these two columns first, so
extra input columns never cause name collisions. `queries` applies each operator to a directory of input tables.
"""
