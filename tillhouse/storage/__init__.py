"""Storage for job output: a warehouse of full-refresh tables, and tables written incrementally in batches."""
