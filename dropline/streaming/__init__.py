"""Structured Streaming versions of the ingest routes and topic monitors."""
