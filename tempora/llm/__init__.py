"""Operators that turn crawled documents, pages and embeddings into training data."""
