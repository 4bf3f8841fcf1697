"""Column-level helpers implemented entirely with Spark's built-in expressions."""
