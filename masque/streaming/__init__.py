"""Structured Streaming ingest of landed person files."""
