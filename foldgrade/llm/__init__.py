"""Prepare a text corpus for training language models: filter, deduplicate, scan and tokenize it.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they return every
input row, including duplicates and null ids, with their results as additional columns. Other columns
pass through, except that a result column overwrites an input column of the same name.
"""
