"""Preparing text and embeddings for language-model training, as Spark jobs.

Nothing outside this package imports it; it uses the library's general helpers.
"""
