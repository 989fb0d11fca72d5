"""Row-level extracts of the fact tables: filtered, enriched, numbered or sampled."""
