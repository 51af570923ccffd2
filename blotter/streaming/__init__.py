"""Structured Streaming jobs over incident extract files as they arrive."""
