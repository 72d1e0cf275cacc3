"""Structured Streaming jobs that keep billing totals and resolved rates current."""
