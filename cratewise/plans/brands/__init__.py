"""Reports on the brands that outlets buy."""
