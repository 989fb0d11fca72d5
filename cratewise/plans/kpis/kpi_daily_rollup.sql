WITH days AS (
    SELECT CAST(generate_series AS DATE) AS kpi_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-04-13', INTERVAL 1 DAY)
), totals AS (
    SELECT region, sale_date AS kpi_date, count(*) AS reports,
           sum(orders_delivered) AS orders, sum(units_sold) AS units, sum(revenue_cop) AS revenue
    FROM fact_daily_sales
    JOIN (SELECT DISTINCT dc_id, region FROM dim_distribution_centers) USING (dc_id)
    GROUP BY ALL
)
SELECT r.region, d.kpi_date,
       (SELECT count(*) FROM dim_distribution_centers c WHERE c.region = r.region) AS total_dcs,
       CAST(coalesce(orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(units, 0) AS BIGINT) AS total_units,
       round_even(coalesce(revenue, 0), 0) AS total_revenue_cop,
       round_even(coalesce(revenue, 0) / greatest(orders, 1), 0) AS avg_ticket_cop,
       reports IS NULL AS is_imputed
FROM cfg_regions r
JOIN days d ON true
LEFT JOIN totals t ON t.region = r.region AND t.kpi_date = d.kpi_date
