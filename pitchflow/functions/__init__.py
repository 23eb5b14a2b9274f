"""Column expressions: pitch geometry, entities, the match clock and exact rounding."""
