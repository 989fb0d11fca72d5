SELECT *, CAST(1 AS BIGINT) AS first_load, CAST(1 AS BIGINT) AS last_load
FROM fact_daily_sales WHERE sale_date IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
