"""Relational building blocks: deduplication, zone
joins, exact percentiles, ranking and insert-only merges."""
