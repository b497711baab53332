"""Plans: the enrichment pipeline and the reports built on it."""
