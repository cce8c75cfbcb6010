"""Operators that turn a raw text corpus into language-model training data.

They take and return DataFrames. Documents have an integer ``doc_id`` and a string ``text``.
Token ids are stored in binary columns as little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without copying.
"""
