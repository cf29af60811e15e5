"""Structured Streaming jobs that keep tables up to date while a test runs."""
