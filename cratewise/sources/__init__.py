"""Readers for input tables and documents, and writers for catalog tables."""
