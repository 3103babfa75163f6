"""Operators that prepare training text: scoring, filtering, deduplication, search and encoding.

Every operator takes and returns DataFrames.  Modules hold one operator each; ``queries`` applies
them to the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables of a folder.
"""
