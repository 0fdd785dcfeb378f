"""Column expressions over raw lines and results; all built-in Spark functions."""
