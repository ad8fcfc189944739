"""DataFrame -> DataFrame operators: cleaning, enrichment, quality and audits."""
