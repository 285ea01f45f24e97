"""Exact reports on buyers, products, prices and sales."""
