"""Structured Streaming jobs: the live form of the batch operators."""
