"""Jobs that modify the warehouse: loads, merges, deletions, audits and compaction."""
