"""DataFrame operators: ids, point-in-time lookups, encodings, splits, checks."""
