"""Batch pipeline from raw CSV files (bronze) to enriched orders (silver) and daily metrics (gold)."""
