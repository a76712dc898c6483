"""Structured Streaming forms of ingest and the incremental aggregates."""
