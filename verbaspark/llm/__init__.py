"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface and the query that applies
it to the ``documents`` or ``pages`` table of a folder.  Nothing outside this
subpackage imports it.
"""
