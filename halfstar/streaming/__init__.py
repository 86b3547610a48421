"""Structured Streaming jobs that process the rating feed."""
