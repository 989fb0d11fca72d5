SELECT * FROM (
    SELECT 'fact_daily_sales' AS table_name, row_id, dc_id FROM fact_daily_sales
    UNION ALL SELECT 'fact_pos_activity', row_id, dc_id FROM fact_pos_activity
)
WHERE dc_id IS NOT NULL AND dc_id NOT IN (SELECT dc_id FROM dim_distribution_centers)
