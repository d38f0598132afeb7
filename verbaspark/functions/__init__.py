"""Column -> Column expressions; each passes nulls through."""
