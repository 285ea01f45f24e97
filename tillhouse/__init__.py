"""Tillhouse: Spark jobs that turn an online shop's raw JSON into tables, summaries and models."""

__version__ = "0.1.0"
