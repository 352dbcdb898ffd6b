"""Structured Streaming jobs over the badge-reader log."""
