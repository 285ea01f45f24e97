"""Readers and writers for the shop's ingestion and export formats."""
