"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators read
only ``doc_id`` and ``text``, treat null text as empty and return one row per input row.
"""
