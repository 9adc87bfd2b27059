"""Column expressions for text, numbers and periods, plus column name normalization."""
