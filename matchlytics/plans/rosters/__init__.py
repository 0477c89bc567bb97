"""Rosters and playing time from the match archive."""
