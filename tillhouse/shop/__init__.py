"""Business rules for validating, transforming and aggregating shop records."""
