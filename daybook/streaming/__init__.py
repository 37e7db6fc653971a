"""Structured Streaming jobs that update tables incrementally as entries and files arrive."""
