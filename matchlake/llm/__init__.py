"""Prepare a text corpus for training language models: extract, filter, deduplicate and pack it.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Operators that add columns overwrite existing columns of the same name and preserve the rest.
Nothing else in the library depends on this package.
"""
