"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with a `text` column and, where documents need an identifier, an integer
`doc_id`. Null text is always treated as empty, and text is never truncated.
"""
