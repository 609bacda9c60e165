"""Column expressions, rule tables and shared DataFrame helpers."""
