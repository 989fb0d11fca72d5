WITH daily AS (
    SELECT dc_id, sale_date, coalesce(sum(orders_delivered), 0) AS orders,
           coalesce(sum(revenue_cop), 0) AS revenue
    FROM fact_daily_sales WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-13' GROUP BY ALL
), grid AS (
    SELECT *, CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-04-13', INTERVAL 1 DAY)) AS DATE)
                  AS sale_date
    FROM (SELECT dc_id, avg(orders) AS mean_orders, avg(revenue) AS mean_revenue FROM daily GROUP BY ALL)
)
SELECT dc_id, sale_date, coalesce(d.orders, mean_orders) AS orders,
       coalesce(revenue, mean_revenue) AS revenue_cop, revenue IS NULL AS is_imputed
FROM grid LEFT JOIN daily d USING (dc_id, sale_date)
