"""Structured Streaming jobs over ride deliveries."""
