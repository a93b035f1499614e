"""Business jobs: salary totals, page-view enrichment and CSV ingestion."""
