"""Structured Streaming jobs: running status counts and event-time hashtag windows."""
