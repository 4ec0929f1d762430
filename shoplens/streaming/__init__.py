"""Structured Streaming jobs that keep the shop's results current as rows arrive."""
