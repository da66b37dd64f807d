"""Source definitions, warehouse table schemas and sentinel values for unknown data."""
