"""Queries that load a batch into a working store."""
