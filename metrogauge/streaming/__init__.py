"""Structured Streaming jobs that incrementally update tables as new files and rows arrive."""
