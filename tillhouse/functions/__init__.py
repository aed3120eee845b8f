"""Column expressions for parsing text, numbers and dates in raw exports."""
