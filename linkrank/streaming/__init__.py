"""Continuous jobs over arriving adjacency files and link records (Structured Streaming)."""
