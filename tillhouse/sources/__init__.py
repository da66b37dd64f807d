"""Readers and writers for extract files, input tables, warehouse tables and the audit log."""
