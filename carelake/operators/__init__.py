"""Reusable DataFrame operators: relational shapes, quality rules, text enrichment, documentation."""
