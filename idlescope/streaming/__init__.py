"""Structured Streaming versions of the access reports."""
