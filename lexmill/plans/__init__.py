"""Query plan patterns shared by the operators: checkpoints, skew-safe lookups, ranking and aggregation."""
