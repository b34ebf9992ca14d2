"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the ``documents``, ``embeddings`` and ``labels`` tables of a folder.
"""
