"""Structured Streaming jobs: the continuous load and live monitors."""
