"""Structured Streaming jobs over the show feed."""
