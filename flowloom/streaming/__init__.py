"""Structured Streaming jobs that incrementally update stores and summaries as data arrives."""
