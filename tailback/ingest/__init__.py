"""Ingest map view lists and captured HTTP responses, and publish the resulting messages."""
