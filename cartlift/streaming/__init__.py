"""Structured Streaming jobs over landed till export files."""
