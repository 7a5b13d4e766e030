"""Operators that prepare text for training language models.

Each module holds one operator over a table of texts, pages or conversations, and the job that
runs it over a whole table. Nothing else in the library depends on this subpackage.
"""
