"""Batch jobs and table-level runs that chain sources, operators and sinks."""
