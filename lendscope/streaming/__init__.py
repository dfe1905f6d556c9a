"""Structured Streaming jobs: request scoring and windowed score drift."""
