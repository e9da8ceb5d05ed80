"""Structured Streaming jobs over the journal."""
