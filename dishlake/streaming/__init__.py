"""Structured Streaming jobs that update tables incrementally, with exactly-once results across restarts."""
