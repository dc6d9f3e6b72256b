"""Structured Streaming versions of the incremental quote jobs."""
