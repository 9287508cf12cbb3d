"""Column-level building blocks: name handling, predicates, scalar helpers and masks."""
