"""Structured Streaming versions of the row jobs."""
