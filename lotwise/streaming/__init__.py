"""Structured Streaming jobs that keep the stored tables current as captured pages arrive."""
