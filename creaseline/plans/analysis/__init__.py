"""Analyses beyond the standard reports: scorecards, match progression, careers and results."""
