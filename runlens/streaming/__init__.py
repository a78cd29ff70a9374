"""Structured Streaming jobs. Each maintains a stored table, resumes after a restart and never drops late data."""
