"""Spark jobs that turn a crawl of forum statistics into records, embeddings and search results."""

__version__ = "0.1.0"
