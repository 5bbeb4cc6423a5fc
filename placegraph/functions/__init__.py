"""Column expressions: text, numbers, JSON values, time and geometry."""
