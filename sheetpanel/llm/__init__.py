"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Words are delimited by ASCII
whitespace, and null text is treated as empty. Operators read only the columns they reference, so
extra columns do not affect them. Nothing else in the library depends on this package.
"""
