"""Operators that prepare text corpora for language model training.

A document table has a BIGINT ``doc_id`` column and a ``text`` column. Every operator reads whole texts, treats null
text as empty, and selects its required columns first, so other columns cannot cause name collisions. Nothing else in
the library depends on this package.
"""
