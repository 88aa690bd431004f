"""Structured-streaming jobs."""
