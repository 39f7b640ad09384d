"""Streaming query management and stateful streaming jobs."""
