"""Structured Streaming jobs over the raw feed, restart-safe and idempotent per micro-batch."""
