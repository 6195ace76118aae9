"""DataFrame operators: extracts, source adapters, reports, wide layouts, reshaping, analyses."""
