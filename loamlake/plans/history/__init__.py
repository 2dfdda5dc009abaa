"""Queries over the archive of daily summaries."""
