"""Reproducible synthetic tables and columns, at any scale."""
