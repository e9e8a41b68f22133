"""Models trained on order and restaurant data, each evaluated on held-out data."""
