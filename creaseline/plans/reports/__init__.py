"""The standard reports. Each takes a scorebook and returns a DataFrame."""
