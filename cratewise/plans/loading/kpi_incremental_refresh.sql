WITH versions AS (
    SELECT 'before' AS version, * FROM fact_daily_sales WHERE loaded_at < TIMESTAMP '2026-03-01'
    UNION ALL SELECT 'after', * FROM fact_daily_sales
), latest AS (
    SELECT * FROM versions WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY version, dc_id, sale_date)
), totals AS (
    SELECT version, region, sale_date AS kpi_date,
           CAST(coalesce(sum(orders_delivered), 0) AS BIGINT) AS total_orders,
           CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units,
           coalesce(sum(revenue_cop), 0) AS total_revenue_cop
    FROM latest JOIN (SELECT DISTINCT dc_id, region FROM dim_distribution_centers) USING (dc_id)
    WHERE region IN (SELECT region FROM cfg_regions) GROUP BY ALL
)
SELECT a.* EXCLUDE (version), b.total_revenue_cop AS previous_revenue_cop,
       CASE WHEN b.region IS NULL THEN 'inserted'
            WHEN a.total_orders = b.total_orders AND a.total_units = b.total_units
             AND a.total_revenue_cop = b.total_revenue_cop THEN 'kept'
            ELSE 'updated' END AS change
FROM totals a
LEFT JOIN totals b ON b.version = 'before' AND b.region = a.region AND b.kpi_date = a.kpi_date
WHERE a.version = 'after'
