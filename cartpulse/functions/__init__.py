"""Column expressions for timestamps and text, using only built-in Spark functions."""
