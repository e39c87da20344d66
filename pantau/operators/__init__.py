"""DataFrame operators: aggregation with per-source de-duplication, checked
lookups and keyed merges."""
