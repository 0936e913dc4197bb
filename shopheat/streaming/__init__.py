"""Structured Streaming jobs over the browse and search topics."""
