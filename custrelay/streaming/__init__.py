"""Structured Streaming jobs over the request log, the delivery attempts and the put log."""
