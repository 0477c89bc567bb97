"""Ingestion, compaction, replay and validation of the archives and the player register."""
