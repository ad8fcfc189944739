"""Preparation of text and embeddings for training language models.

Each module holds one operator on DataFrames and the job that applies it to
the ``documents`` or ``embeddings`` table of a folder.
"""
