"""Structured Streaming jobs that update stored tables as data arrives."""
