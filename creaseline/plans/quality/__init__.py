"""Data quality checks: constraint violations, missing balls, result mismatches, ambiguous names."""
