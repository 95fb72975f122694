"""Operators for preparing text corpora: filtering, deduplication, tokenizing and scoring.

Each module holds one operator on documents (or web pages) and the model it
learns, if any.  ``queries`` applies them to stored tables.
"""
