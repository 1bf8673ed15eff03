"""Structured Streaming jobs that keep silver, the current panel and region means up to date."""
