"""Structured Streaming jobs: the three counting streams and their writer."""
