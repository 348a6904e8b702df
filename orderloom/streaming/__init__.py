"""Structured Streaming jobs. Each resumes from its checkpoint without duplicating side effects."""
