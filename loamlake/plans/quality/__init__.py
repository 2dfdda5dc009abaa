"""Data quality queries for batches and stored tables."""
