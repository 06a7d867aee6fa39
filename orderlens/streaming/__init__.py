"""Structured Streaming jobs over arriving payment attempts."""
