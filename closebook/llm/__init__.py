"""Text corpus preprocessing for language model training.

The operators read documents with an integer ``doc_id`` and a ``text`` column. Null text is treated
as empty, text is never truncated, other columns are ignored regardless of name, and empty input
produces empty output. Nothing else in the library depends on this package.
"""
