"""Operators that turn a crawled corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
