"""Incremental extraction as a Structured Streaming query."""
