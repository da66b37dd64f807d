"""Column expressions for cleaning, keys, calendar rules and measures, using only Spark built-ins."""
