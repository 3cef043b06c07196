"""Operators that prepare text corpora, web pages and embeddings for training language models.

Every operator takes and returns Spark DataFrames and runs its per-text work in Arrow batches on
the executors. Nothing else in the library imports this package.
"""
