"""Spark ML models for match forecasting and player similarity."""
