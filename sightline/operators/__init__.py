"""DataFrame operators: checks, enrichment steps, reports, spatial and density operators."""
