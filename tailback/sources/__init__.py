"""Readers for the input tables and the message topics."""
