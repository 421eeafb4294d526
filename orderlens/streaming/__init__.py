"""Structured Streaming jobs over export lines as files land."""
