"""Structured Streaming over the examination change feed, and the current-state table."""
