"""Operators that prepare text corpora for training language models.

Every module holds one operator with a general interface and a job that applies it to the
``documents``, ``pages`` or ``benchmark`` table of a folder. Nothing outside this package
imports it.
"""
