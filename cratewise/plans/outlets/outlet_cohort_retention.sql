WITH weeks AS (
    SELECT DISTINCT pos_id, CAST(date_trunc('week', activity_date) AS DATE) AS monday
    FROM fact_pos_activity WHERE activity_date <= DATE '2026-04-13'
), placed AS (
    SELECT *, min(monday) OVER (PARTITION BY pos_id) AS cohort_week FROM weeks
), grid AS (
    SELECT cohort_week, unnest(generate_series(0, (DATE '2026-04-13' - cohort_week) // 7)) AS weeks_since,
           cohort_size
    FROM (SELECT cohort_week, count(DISTINCT pos_id) AS cohort_size FROM placed GROUP BY ALL)
)
SELECT g.*, count(pos_id) AS active_outlets, count(pos_id) / cohort_size AS retention
FROM grid g
LEFT JOIN placed p ON p.cohort_week = g.cohort_week AND p.monday - p.cohort_week = 7 * weeks_since
GROUP BY g.cohort_week, weeks_since, cohort_size
