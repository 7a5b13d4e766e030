"""Structured Streaming versions of the payment and score jobs."""
