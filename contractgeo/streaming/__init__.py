"""Structured Streaming jobs over contract rows arriving as files."""
