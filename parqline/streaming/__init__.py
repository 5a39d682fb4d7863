"""Structured Streaming jobs. All are exactly-once and restartable, and never drop late data."""
