"""Structured Streaming ingest and incremental refresh of daily results."""
