"""Structured Streaming queries: bronze ingest, silver validation and dedup, and the triggered run."""
