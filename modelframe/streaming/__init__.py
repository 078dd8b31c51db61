"""Structured Streaming jobs on file sources: scoring with a saved model and incremental evaluation."""
