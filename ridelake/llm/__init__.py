"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages:
near and exact duplicates, toxicity scores, main-text extraction, token counts,
packing, personal data, repeated passages, benchmark leaks and secrets.
``queries`` applies each of them to the tables of a data folder.
"""
