"""Structured Streaming jobs over landed change files."""
