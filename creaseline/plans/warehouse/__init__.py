"""The warehouse star schema and its load, merge and validation jobs."""
