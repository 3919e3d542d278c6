"""Structured Streaming jobs over capture rows arriving as files."""
