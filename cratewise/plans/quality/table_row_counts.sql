SELECT 'dim_distribution_centers' AS table_name, count(*) AS row_count FROM dim_distribution_centers
UNION ALL SELECT 'fact_daily_sales', count(*) FROM fact_daily_sales
UNION ALL SELECT 'fact_pos_activity', count(*) FROM fact_pos_activity
UNION ALL SELECT 'fact_trade_promos', count(*) FROM fact_trade_promos
UNION ALL SELECT 'track_documents', count(*) FROM track_documents
UNION ALL SELECT 'step_toggles', count(*) FROM step_toggles
