"""Domain-agnostic DataFrame operators: lookups, ordered windows, merges, keys and graphs."""
