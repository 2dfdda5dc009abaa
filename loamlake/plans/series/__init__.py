"""Per-plant time series queries."""
