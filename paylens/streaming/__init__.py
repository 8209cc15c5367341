"""Structured Streaming jobs that incrementally update tables as extract files and price pages arrive."""
