"""Structured Streaming jobs that process the shop's files incrementally as they arrive."""
