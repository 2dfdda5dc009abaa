"""Queries that run the archive, catalogue and compaction jobs on a working store."""
