"""Data profiling: check the grain and key uniqueness of the sources before relying on them."""
