"""Approximate aggregation and machine learning queries."""
