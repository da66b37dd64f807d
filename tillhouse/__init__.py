"""Tillhouse: a layered retail warehouse on Spark, from CSV extracts to a star schema."""

__version__ = "0.1.0"
