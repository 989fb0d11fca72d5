WITH latest AS (
    SELECT dc_id, sale_date, coalesce(units_sold, 0) AS units
    FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
), weekly AS (
    SELECT *, sum(units) OVER (PARTITION BY dc_id ORDER BY sale_date
                               RANGE INTERVAL 6 DAY PRECEDING) AS week_units
    FROM latest
), directory AS (
    SELECT dc_id, monthly_capacity_units AS capacity_units FROM dim_distribution_centers
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id)
)
SELECT dc_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
       CAST(sum(units) AS BIGINT) AS units_sold, capacity_units,
       CASE WHEN capacity_units > 0 THEN sum(units) / capacity_units END AS utilization,
       CAST(max(week_units) AS BIGINT) AS peak_7d_units
FROM weekly LEFT JOIN directory USING (dc_id) GROUP BY dc_id, month_start, capacity_units
