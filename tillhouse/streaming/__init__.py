"""Structured Streaming jobs. Each has its own checkpoint and resumes without data loss or duplicates."""
