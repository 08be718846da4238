"""Approximate aggregates from bounded-size sketches, and a weighted sample for analysts."""
