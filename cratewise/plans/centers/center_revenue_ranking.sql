WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
), directory AS (
    SELECT dc_id, region FROM dim_distribution_centers
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id)
), monthly AS (
    SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, dc_id,
           coalesce(sum(revenue_cop), 0) AS revenue_cop
    FROM latest JOIN directory USING (dc_id)
    WHERE region IN (SELECT region FROM cfg_regions) GROUP BY ALL
), ranked AS (
    SELECT region, month_start,
           row_number() OVER (league ORDER BY revenue_cop DESC, dc_id) AS revenue_rank,
           dc_id, revenue_cop, revenue_cop / nullif(sum(revenue_cop) OVER league, 0) AS revenue_share
    FROM monthly WINDOW league AS (PARTITION BY region, month_start)
)
SELECT r.*, p.revenue_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p
       ON p.dc_id = r.dc_id AND p.month_start = CAST(r.month_start - INTERVAL 1 MONTH AS DATE)
WHERE r.revenue_rank <= 3
