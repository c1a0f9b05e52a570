"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables of a source folder and derives compact result columns.
Nothing outside this subpackage depends on it.
"""
