"""Structured Streaming jobs over incoming point batches."""
