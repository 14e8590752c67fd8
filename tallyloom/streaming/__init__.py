"""Structured Streaming versions of the counting and cleaning jobs."""
