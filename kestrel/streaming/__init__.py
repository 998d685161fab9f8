"""Structured Streaming versions of the incremental jobs, restartable with exactly-once output."""
