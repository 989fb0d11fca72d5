WITH cells AS (
    SELECT 'dim_distribution_centers' AS table_name, row_id, 'dock_count' AS column_name,
           CAST(dock_count AS DOUBLE) AS found_value, 1 AS low, 48 AS high
    FROM dim_distribution_centers
    UNION ALL
    SELECT 'fact_daily_sales', row_id, 'revenue_cop', revenue_cop, 0, NULL FROM fact_daily_sales
    UNION ALL
    SELECT 'fact_daily_sales', row_id, 'fill_rate_pct', fill_rate_pct, 0, 1 FROM fact_daily_sales
    UNION ALL
    SELECT 'fact_pos_activity', row_id, 'units_purchased', units_purchased, 1, NULL
    FROM fact_pos_activity
)
SELECT table_name, row_id, column_name, found_value,
       CASE WHEN found_value < low THEN 'below' ELSE 'above' END AS side
FROM cells WHERE NOT isnan(found_value) AND (found_value < low OR found_value > high)
