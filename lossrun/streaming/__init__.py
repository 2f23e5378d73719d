"""Structured Streaming versions of the claims jobs."""
