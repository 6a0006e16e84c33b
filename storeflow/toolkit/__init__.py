"""Domain-agnostic utilities for skew-resistant joins, ranking and distinct counts."""
