"""Data exchange with external systems: CSV ingestion and database export."""
