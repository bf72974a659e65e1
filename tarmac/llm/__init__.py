"""Preparing text corpora for language-model training: filtering, deduplication, extraction, encoding.

Each module holds one operator with its own interface; ``queries`` applies them
to landed ``documents``, ``pages`` and ``benchmark`` tables.
"""
