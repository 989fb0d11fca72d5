"""General-purpose DataFrame operators that tolerate heavy key skew."""
