WITH stored AS (
    SELECT 'dim_distribution_centers' AS table_name, row_id, to_json(t) AS record
    FROM dim_distribution_centers t
    UNION ALL SELECT 'fact_daily_sales', row_id, to_json(t)
    FROM (SELECT * REPLACE (if(isnan(fill_rate_pct), NULL, fill_rate_pct) AS fill_rate_pct)
          FROM fact_daily_sales) t
    UNION ALL SELECT 'fact_pos_activity', row_id, to_json(t) FROM fact_pos_activity t
    UNION ALL SELECT 'fact_trade_promos', row_id, to_json(t)
    FROM (SELECT * REPLACE (if(isnan(budget_cop), NULL, budget_cop) AS budget_cop)
          FROM fact_trade_promos) t
), widths (table_name, width) AS (
    VALUES ('dim_distribution_centers', 14), ('fact_daily_sales', 12),
           ('fact_pos_activity', 13), ('fact_trade_promos', 13)
)
SELECT table_name, count(row_id) AS row_count, CAST(width AS BIGINT) AS column_count,
       CAST(coalesce(sum(len([t FOR t IN json_type(record, '$.*') IF t = 'NULL'])), 0) AS BIGINT)
           AS null_cells,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM widths LEFT JOIN stored USING (table_name) GROUP BY table_name, width
