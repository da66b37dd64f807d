"""Pipelines that load extracts through the landing, mapping, normalized and dimensional layers."""
