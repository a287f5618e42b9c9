"""Restartable Structured Streaming loads over folders where new files arrive."""
