SELECT region, sale_date AS kpi_date,
       CAST(coalesce(sum(orders_delivered), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units,
       coalesce(sum(revenue_cop), 0) AS total_revenue_cop
FROM fact_daily_sales
JOIN (SELECT DISTINCT dc_id, region FROM dim_distribution_centers) USING (dc_id)
WHERE sale_date IS NOT NULL AND region IN (SELECT region FROM cfg_regions)
GROUP BY ALL
