WITH cells AS (
    SELECT 'dim_distribution_centers' AS table_name, *
    FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id)) AS VARCHAR) FROM dim_distribution_centers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'fact_daily_sales', *
    FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id)) AS VARCHAR) FROM fact_daily_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'fact_pos_activity', *
    FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id)) AS VARCHAR) FROM fact_pos_activity)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'fact_trade_promos', *
    FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id)) AS VARCHAR) FROM fact_trade_promos)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_id)))
)
SELECT table_name, row_id, column_name FROM cells
WHERE column_name <> 'budget_cop'
  AND (cell IS NULL OR (column_name = 'fill_rate_pct' AND cell LIKE '%nan'))
