"""Structured Streaming jobs that update metrics and alerts as event files arrive."""
