"""Batch and streaming queries over the captured feed."""
