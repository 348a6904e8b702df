"""Batch jobs that modify stored tables. Each is safe to interrupt and rerun."""
