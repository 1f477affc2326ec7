"""Structured Streaming jobs that keep the sales fact and daily revenue current."""
