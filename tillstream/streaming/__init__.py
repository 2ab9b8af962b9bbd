"""Structured Streaming jobs over the transactions topic and the request log."""
