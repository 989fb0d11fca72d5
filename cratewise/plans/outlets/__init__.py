"""Reports and models on the outlets that the centers supply."""
