"""Structured Streaming jobs over landed snapshot rows."""
