"""Structured Streaming jobs. All of them retain late data and resume after a restart."""
