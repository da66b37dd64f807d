"""Reporting layer: sales reports, models, audit views and row-level security."""
