"""Structured Streaming jobs over purchases arriving in ``ingested_at`` order."""
