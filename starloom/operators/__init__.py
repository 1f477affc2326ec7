"""Warehouse operators Spark does not ship as one call: dense surrogate keys,
skew-safe dimension lookups, newest-version selection, Type-1 upsert and a
versioned table store with an atomic publish step."""
