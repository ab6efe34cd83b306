"""Structured Streaming ingest of posted JSON records."""
