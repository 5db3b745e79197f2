"""Structured Streaming jobs over arriving order-line messages."""
