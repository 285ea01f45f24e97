"""Affinity analysis: co-purchased products, household grouping and shopper similarity."""
