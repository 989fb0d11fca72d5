WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
)
SELECT dc_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, count(*) AS reported_days,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
       coalesce(sum(revenue_cop), 0) AS revenue_cop
FROM latest GROUP BY ALL
