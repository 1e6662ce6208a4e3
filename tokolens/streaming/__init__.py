"""Structured Streaming jobs over listing scrapes as they are ingested."""
