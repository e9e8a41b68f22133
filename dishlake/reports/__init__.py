"""The standard reports over the published gold table."""
