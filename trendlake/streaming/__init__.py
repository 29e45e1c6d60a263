"""Structured Streaming versions of the merges and counts."""
