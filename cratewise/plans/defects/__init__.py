"""Injection of known defect classes into the star schema tables."""
