"""Queries over incoming API responses and staged batches, before they are loaded."""
