"""Structured Streaming versions of the ingest and selection jobs."""
