"""Approximate aggregations using fixed-size sketches, and sampling for trial runs."""
