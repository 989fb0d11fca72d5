"""Reports on the distribution centers."""
