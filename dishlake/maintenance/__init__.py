"""Table maintenance: incremental loads, backfills, corrections, compaction and exports."""
