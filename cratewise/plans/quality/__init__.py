"""Data quality checks and metrics for the star schema."""
