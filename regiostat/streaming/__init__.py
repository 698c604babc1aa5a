"""Structured Streaming jobs over the landed measure feed."""
