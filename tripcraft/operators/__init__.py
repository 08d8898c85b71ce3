"""DataFrame -> DataFrame operators: enrichment, cleaning, reports and checks."""
