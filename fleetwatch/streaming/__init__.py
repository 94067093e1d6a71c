"""Structured Streaming jobs over the reading feed and landed log lines."""
