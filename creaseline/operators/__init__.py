"""Generic, skew-resistant DataFrame operators with no cricket-specific logic."""
