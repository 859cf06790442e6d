"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents; ``queries`` applies
them to the tables of a folder.  Texts are processed whole.  A NULL text counts
as an empty one, a repeated row is a document of its own, and columns that an
operator does not name never reach it, so their names cannot clash.
"""
