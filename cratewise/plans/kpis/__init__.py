"""Regional and per-center KPIs."""
