"""Structured Streaming jobs over landed feed lines."""
