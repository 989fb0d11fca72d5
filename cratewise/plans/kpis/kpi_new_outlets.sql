WITH firsts AS (
    SELECT dc_id, pos_id, min(activity_date) AS kpi_date
    FROM fact_pos_activity WHERE activity_date IS NOT NULL AND dc_id IS NOT NULL GROUP BY ALL
)
SELECT dc_id, kpi_date, count(*) AS new_pos,
       CAST(sum(count(*)) OVER (PARTITION BY dc_id ORDER BY kpi_date) AS BIGINT) AS total_pos
FROM firsts GROUP BY dc_id, kpi_date
