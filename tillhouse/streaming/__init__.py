"""Structured Streaming versions of the loads and summaries.

Data may arrive days late and must still be included, so these streams do not use watermarks. Results
are independent of micro-batch boundaries and query restarts.
"""
