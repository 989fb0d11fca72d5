"""Tests for the cratewise package."""
