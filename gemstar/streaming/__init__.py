"""Structured Streaming jobs over landed raw event deliveries."""
