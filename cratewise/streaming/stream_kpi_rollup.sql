WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
)
SELECT region, sale_date AS kpi_date, count(*) AS reporting_dcs,
       CAST(coalesce(sum(orders_delivered), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units,
       coalesce(sum(revenue_cop), 0) AS total_revenue_cop,
       round_even(total_revenue_cop / greatest(total_orders, 1), 0) AS avg_ticket_cop
FROM latest JOIN (SELECT DISTINCT dc_id, region FROM dim_distribution_centers) USING (dc_id)
WHERE region IN (SELECT region FROM cfg_regions) GROUP BY region, sale_date
