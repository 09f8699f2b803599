"""Preparation of training data for language models: search, counting, de-duplication, mixing.

Each module holds one operator with its own general interface; ``queries`` applies the operators
to the tables ``documents`` and ``embeddings`` of a folder.
"""
