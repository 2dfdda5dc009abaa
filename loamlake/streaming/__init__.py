"""Structured Streaming jobs that keep tables up to date as API responses and readings arrive."""
