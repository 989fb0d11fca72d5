WITH directory AS (
    SELECT dc_id, opened_date FROM dim_distribution_centers
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id)
), days AS (
    SELECT *, CAST(unnest(generate_series(DATE '2025-10-01', DATE '2026-04-13', INTERVAL 1 DAY)) AS DATE)
                  AS calendar_date
    FROM directory
)
SELECT dc_id, calendar_date, opened_date <= calendar_date AS is_open FROM days
