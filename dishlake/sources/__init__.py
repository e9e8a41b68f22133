"""I/O for CSV drops, partitioned Parquet, the catalog and shared scratch space."""
