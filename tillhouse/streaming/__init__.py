"""Structured Streaming jobs that incrementally update the tables as files land."""
