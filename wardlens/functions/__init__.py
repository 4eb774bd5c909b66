"""Column expressions for numbers, times, text and arrays."""
