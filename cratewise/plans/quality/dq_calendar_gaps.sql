WITH days AS (
    SELECT dc_id, sale_date, lag(sale_date) OVER (PARTITION BY dc_id ORDER BY sale_date) AS previous
    FROM fact_daily_sales WHERE sale_date IS NOT NULL
)
SELECT dc_id, previous + 1 AS gap_start, sale_date - 1 AS gap_end,
       sale_date - previous - 1 AS missing_days
FROM days WHERE sale_date - previous > 1
