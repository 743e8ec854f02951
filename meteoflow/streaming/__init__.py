"""Structured Streaming: the hourly ingest over landings as they arrive."""
