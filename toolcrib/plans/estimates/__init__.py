"""Approximate aggregations using fixed-size sketches, for when an exact result is not worth a full shuffle."""
