"""Operators that turn a text corpus into training data for a language model.

Each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. ``offermill.llm.jobs``
runs them against a directory of tables.
"""
