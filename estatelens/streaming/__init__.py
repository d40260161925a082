"""Structured Streaming jobs over the message topics and run reports."""
