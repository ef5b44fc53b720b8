"""Structured Streaming jobs over the live message stream and the landing log."""
