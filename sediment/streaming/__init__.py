"""Structured Streaming jobs that keep silver, current and summary tables up to date."""
