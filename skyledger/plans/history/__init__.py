"""History table maintenance: compaction, merges, backfills, exports and change tracking."""
