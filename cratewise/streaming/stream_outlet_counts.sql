WITH visits AS (
    SELECT region, activity_date, pos_id,
           min(activity_date) OVER (PARTITION BY region, pos_id) AS first_day
    FROM fact_pos_activity
    WHERE activity_date IS NOT NULL AND region IN (SELECT region FROM cfg_regions)
)
SELECT region, activity_date AS kpi_date, count(DISTINCT pos_id) AS active_pos,
       count(DISTINCT pos_id) FILTER (activity_date = first_day) AS new_pos
FROM visits GROUP BY ALL
