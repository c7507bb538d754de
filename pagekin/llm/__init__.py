"""Operators that prepare a text corpus for training: filter, deduplicate, search, mix and pack.

Nothing else in the library depends on this subpackage.
"""
