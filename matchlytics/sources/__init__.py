"""Data sources and sinks: schemas, readers, output tables and shared storage."""
