"""Idempotent sinks: replaying a batch has no additional effect."""
