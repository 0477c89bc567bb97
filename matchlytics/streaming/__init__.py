"""Structured Streaming jobs over the mixed feed of match records and events."""
