"""Approximate aggregations using bounded-size sketches, where exact results would require a large shuffle."""
