"""Structured Streaming jobs over the reading and alert topics."""
