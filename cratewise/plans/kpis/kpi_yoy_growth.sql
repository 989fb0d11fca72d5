WITH daily AS (
    SELECT dc_id, sale_date, coalesce(sum(revenue_cop), 0) AS revenue_cop
    FROM fact_daily_sales WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT d.*, p.revenue_cop AS prior_revenue_cop,
       d.revenue_cop / nullif(p.revenue_cop, 0) - 1 AS yoy_revenue_growth
FROM daily d
LEFT JOIN daily p ON p.dc_id = d.dc_id AND p.sale_date = CAST(d.sale_date - INTERVAL 12 MONTH AS DATE)
