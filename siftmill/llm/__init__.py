"""Operators that turn a raw text corpus into training data for language models.

They take *documents*: a DataFrame with ``doc_id`` (bigint), ``text`` and any other columns. Ids
may be null or duplicated, and null text is treated as empty. A *word* is a sequence of characters
other than ASCII whitespace. No other siftmill package depends on this one.
"""
