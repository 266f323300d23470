"""Operators that prepare a text corpus for training a language model.

A documents table has an integer ``doc_id`` column and a ``text`` column. Every operator processes the
full text, treats null text as empty and ignores extra columns regardless of their names. A word is a
run of characters other than the space and U+0009 to U+000D.

Nothing else in the library depends on this package.
"""
