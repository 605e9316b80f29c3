"""Structured Streaming jobs that incrementally update result tables from posts, logs and cubes."""
