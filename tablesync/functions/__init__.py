"""Column-level helpers built from Spark's own expressions: types, times, variants, SQL text, logs."""
