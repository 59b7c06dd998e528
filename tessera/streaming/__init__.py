"""Incremental versions of the feed roll-ups, run as Structured Streaming queries."""
