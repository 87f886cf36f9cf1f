"""Structured Streaming jobs that incrementally update tables as files arrive."""
