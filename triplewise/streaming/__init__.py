"""Structured Streaming jobs: incremental pairs, classification and release watch."""
