"""Daily pipeline orchestration: resource loads, downstream summaries and resumable runs."""
