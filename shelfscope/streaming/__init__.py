"""Structured Streaming jobs that incrementally update tables as dumps and feeds arrive."""
