"""Queries that replay a snapshot through a stream."""
