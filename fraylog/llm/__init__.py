"""Operators that prepare large text collections for language-model training.

Every operator takes a DataFrame and names of its id and text columns, reads
no other column, and returns one result row per input row unless it says
otherwise.  ``jobs`` applies them to stored tables.
"""
