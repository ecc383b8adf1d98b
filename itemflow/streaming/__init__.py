"""Structured Streaming jobs: the continuous intake and stream monitors."""
