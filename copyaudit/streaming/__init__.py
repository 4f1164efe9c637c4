"""Structured Streaming jobs that keep reconciliation results current as rows arrive."""
