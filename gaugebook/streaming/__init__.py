"""Structured Streaming jobs that incrementally maintain tables as files and updates arrive."""
