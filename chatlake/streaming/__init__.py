"""Structured Streaming jobs over message deliveries."""
