"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames. Documents are rows with at least
`doc_id` (long) and `text` (string); a null text counts as an empty one, other
columns are ignored, and an empty table gives an empty result.
"""
