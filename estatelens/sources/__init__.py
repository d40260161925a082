"""Readers and writers: stored tables, message topics, staging, open data, seeds."""
