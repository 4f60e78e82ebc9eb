"""Operators for preparing text corpora: tokens, languages, duplicates, leaks, secrets and quality.

Each module holds one operator with its own docstring on method, inputs and odd cases, and
the named job that applies it to the ``documents`` table of a folder.
"""
