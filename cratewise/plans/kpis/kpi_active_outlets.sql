WITH grid AS (
    SELECT region,
           CAST(unnest(generate_series(DATE '2025-10-01', DATE '2026-04-13', INTERVAL 1 DAY)) AS DATE)
               AS kpi_date
    FROM cfg_regions
), visits AS (
    SELECT DISTINCT region, activity_date, pos_id FROM fact_pos_activity
)
SELECT g.region, kpi_date,
       count(DISTINCT pos_id) FILTER (activity_date = kpi_date) AS active_pos,
       count(DISTINCT pos_id) AS active_pos_28d
FROM grid g
LEFT JOIN visits v ON v.region = g.region AND activity_date BETWEEN kpi_date - 27 AND kpi_date
GROUP BY ALL
