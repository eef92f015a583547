"""Structured Streaming versions of the live views."""
