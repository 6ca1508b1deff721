"""Structured Streaming jobs over arriving survey rows and training-metric logs."""
