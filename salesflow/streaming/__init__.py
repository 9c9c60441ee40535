"""Structured Streaming versions of the ingest, stock and summary jobs."""
