"""Structured Streaming building blocks: schedules, window reports and persistent state."""
