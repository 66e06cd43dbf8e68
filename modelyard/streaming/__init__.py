"""Streaming jobs that update tables incrementally as input files arrive, and their sink tables."""
