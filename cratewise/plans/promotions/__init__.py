"""Trade promotion matching and performance analysis."""
