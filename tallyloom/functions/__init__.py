"""Column expressions for parsing and normalizing exported text."""
