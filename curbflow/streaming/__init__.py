"""Structured Streaming jobs that incrementally update the layers and monitors as files arrive."""
