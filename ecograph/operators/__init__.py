"""DataFrame -> DataFrame operators: selection, extraction, spatial and as-of joins, search, graph."""
