"""Preparing text for language-model training: filtering, deduplication, private data, mixing, encoding."""
