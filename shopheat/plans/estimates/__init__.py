"""Approximate aggregations using bounded-size sketches with known error bounds."""
