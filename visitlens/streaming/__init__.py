"""Structured Streaming jobs over the raw action feed."""
