"""Structured Streaming jobs that keep the lake and its live results up to date."""
