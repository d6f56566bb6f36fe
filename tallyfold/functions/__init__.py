"""Column expressions, and the means to call them and a caller's own logic by name in SQL."""
