"""Structured Streaming jobs over the history feed and scoring requests."""
