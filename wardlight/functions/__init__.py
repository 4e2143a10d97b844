"""Column expressions for timestamps, strings, lenient JSON field access and clinical rules."""
