"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, redact, score, mix and tokenize documents, and search their embeddings.
Nothing else in the library depends on this subpackage.
"""
