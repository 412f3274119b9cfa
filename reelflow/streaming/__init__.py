"""Structured Streaming jobs over landed tables that arrive over time."""
