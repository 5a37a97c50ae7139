"""Column expressions for string parsing, timestamp arithmetic, rounding and monetary amounts."""
