"""Streaming jobs over the input tables."""
