"""Structured Streaming variant of the incremental sync."""
