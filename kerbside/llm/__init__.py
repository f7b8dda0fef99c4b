"""Preparing text corpora for training language models.

Every operator takes a DataFrame with a document id and a text column and
returns a DataFrame with one row per document (or per finding); none of them
changes its input. ``queries`` applies them to a folder of corpus tables.
"""
