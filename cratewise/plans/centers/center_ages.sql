SELECT row_id, dc_id, opened_date, opened_date + 364 AS first_year_end,
       (DATE '2026-04-13' - opened_date) / 365 AS age_years
FROM dim_distribution_centers
