"""Structured Streaming jobs that update tables as API responses and trades arrive."""
