"""Structured Streaming queries. Each is checkpointed and resumes without data loss or duplicates."""
