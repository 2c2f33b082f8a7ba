"""Structured Streaming jobs that keep the daily counters current as rows arrive."""
