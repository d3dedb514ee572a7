"""Structured Streaming jobs and the batch-id result tables they maintain."""
