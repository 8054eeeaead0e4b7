"""Preparation of text corpora for training language models.

Each module holds one operation on a DataFrame of documents, and below it the
job that runs the operation over the ``documents`` (or ``pages``) table of a
data folder.
"""
