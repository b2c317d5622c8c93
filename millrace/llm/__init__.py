"""Operators that turn a raw corpus into training data for language models.

Each operator has its own module, whose docstring describes the algorithm and edge-case handling.
Documents are rows with ``doc_id`` and ``text`` columns. Operators read only their documented
columns, so extra columns never cause name collisions, and filters pass them through unchanged.
"""
