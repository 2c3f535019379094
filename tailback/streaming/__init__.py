"""Structured Streaming jobs. Each resumes from its checkpoints without data loss or duplicates."""
