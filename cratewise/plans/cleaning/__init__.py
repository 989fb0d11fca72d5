"""Jobs that clean the raw tables and quarantine rows that cannot be repaired."""
