"""DataFrame operators: ordered scans, graph patterns, lookups, classification."""
