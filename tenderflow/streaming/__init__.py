"""Incremental refresh of the page store with Structured Streaming."""
