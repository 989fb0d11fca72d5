SELECT row_id, dc_id, opened_date, opened_date - DATE '2026-04-13' AS days_ahead
FROM dim_distribution_centers WHERE opened_date > DATE '2026-04-13'
