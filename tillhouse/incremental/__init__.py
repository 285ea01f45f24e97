"""Incremental table updates from change feeds, and history tracking."""
