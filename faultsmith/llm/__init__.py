"""Transformations that prepare a text corpus for language model training.

They take a DataFrame of documents with at least ``doc_id`` and ``text``. Nothing else in the library depends on them.
"""
