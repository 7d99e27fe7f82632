"""Structured Streaming jobs that count late-arriving rows exactly once and can be safely restarted at any point."""
