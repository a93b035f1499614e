"""Cross-job lineage: transitive dependencies between datasets, columns and runs, at any depth."""
