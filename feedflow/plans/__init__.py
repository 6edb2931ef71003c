"""Batch jobs that read DataFrames and write to a topic or to storage."""
