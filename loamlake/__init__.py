"""Ingest, archive and monitor plant sensor readings with Apache Spark."""

__version__ = "0.1.0"
