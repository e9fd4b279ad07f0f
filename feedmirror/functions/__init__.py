"""Column expressions composed of Spark built-in functions. None of them raises on malformed data."""
