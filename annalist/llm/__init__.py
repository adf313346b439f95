"""Preparation of text for language-model training: filtering, de-duplication, mixing and tokenizing.

Every operator takes DataFrames and returns DataFrames. Operators read only the
columns they name (``doc_id`` and ``text``, or what their arguments say), so
further columns of any name pass by without a clash. A NULL text counts as an
empty one.
"""
