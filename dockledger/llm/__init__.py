"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Jobs are defined in ``jobs`` and call operators
that take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Extra
columns never affect results, regardless of their names.
"""
