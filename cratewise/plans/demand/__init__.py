"""Decomposing, cleaning and forecasting the centers' daily orders."""
