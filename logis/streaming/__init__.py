"""Structured Streaming maintenance of the price, rate and yield tables."""
