"""Structured Streaming jobs with checkpointing and exactly-once writes."""
