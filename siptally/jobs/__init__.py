"""Batch jobs that read input, apply operators and persist results. Safe to interrupt and rerun."""
