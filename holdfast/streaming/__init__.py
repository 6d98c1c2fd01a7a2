"""Structured Streaming jobs that update tables incrementally using the batch operators."""
