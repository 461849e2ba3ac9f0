"""Operators that turn a large corpus of raw text into training data for language models.

Unless noted otherwise, an operator takes documents with a long ``doc_id`` and a string ``text``
and returns one row per input row, so empty input produces empty output. Other columns are ignored
or passed through, and any that share a name with an output column are overwritten.
"""
