"""Queries for outlier detection and outlier-filtered summaries."""
