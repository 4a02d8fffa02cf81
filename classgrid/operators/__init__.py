"""Table-level operators: cleaning, transforms and aggregations."""
