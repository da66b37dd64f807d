"""Data quality checks and reconciliation. Checks on the same table share a single scan where possible."""
