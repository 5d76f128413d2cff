"""Operators that prepare a text corpus for training a language model.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Words are delimited by
ASCII whitespace (space and U+0009 to U+000D). Nothing outside this package depends on it.
"""
