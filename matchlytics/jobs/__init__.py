"""Batch jobs. Each takes input and output paths, writes its tables and is safe to rerun."""
