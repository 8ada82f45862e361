"""Structured Streaming versions of the bill jobs."""
