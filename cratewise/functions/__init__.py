"""Column expressions for numbers, dates, text, constant lookups, geospatial data and seeded sampling."""
