"""Structured Streaming versions of staging and the stream-friendly reports."""
