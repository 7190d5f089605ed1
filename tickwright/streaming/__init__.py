"""Structured Streaming jobs, each restartable from its own checkpoint."""
