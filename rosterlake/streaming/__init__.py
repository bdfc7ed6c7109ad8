"""Structured Streaming jobs that keep tables current as files, rows or log entries arrive."""
