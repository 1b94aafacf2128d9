"""Structured Streaming jobs and their keyed change logs."""
