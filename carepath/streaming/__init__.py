"""Structured Streaming jobs that keep the fact table and marts current."""
