"""Structured Streaming jobs that keep indexes and tables up to date."""
