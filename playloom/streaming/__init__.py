"""Structured Streaming jobs. Each can be stopped and restarted without losing or duplicating rows."""
