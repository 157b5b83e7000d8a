"""Structured Streaming jobs that incrementally update tables and files as data arrives."""
