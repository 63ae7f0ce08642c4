"""Query plan utilities: lineage truncation, size estimation and predicate pushdown barriers."""
