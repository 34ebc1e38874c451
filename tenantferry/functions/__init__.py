"""Column expressions for matching names and formatting routing keys."""
