"""Structured Streaming ingest of live feeds."""
