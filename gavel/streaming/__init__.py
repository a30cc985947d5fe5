"""Structured Streaming jobs over the counter feed."""
