"""DataFrame transformations for parsing, cleaning, scoping, aggregation and reconciliation."""
