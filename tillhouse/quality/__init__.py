"""Data quality: validation specs, raw JSON profiling and cross-table integrity checks."""
