"""Incremental (Structured Streaming) versions of the ingest and series jobs."""
