"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text``, ...) or embeddings; ``queries`` applies them to a table folder.
"""
