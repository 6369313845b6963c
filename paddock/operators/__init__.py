"""Table-level operators: upserts, merges, row-level changes, row history and audits."""
