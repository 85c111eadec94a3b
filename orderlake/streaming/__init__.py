"""Structured Streaming jobs that keep Silver lines and daily sales current as rows arrive."""
