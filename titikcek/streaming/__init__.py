"""Structured Streaming jobs over ground-check submissions and delivery files."""
