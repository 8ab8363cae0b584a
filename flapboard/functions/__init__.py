"""Column expressions and DataFrame helpers that use only built-in Spark functions."""
