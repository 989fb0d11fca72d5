WITH cells AS (
    SELECT 'fact_daily_sales' AS table_name, *
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (row_id, loaded_at)) AS VARCHAR) FROM fact_daily_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'fact_pos_activity', *
    FROM (SELECT CAST(COLUMNS(* EXCLUDE (row_id, loaded_at)) AS VARCHAR) FROM fact_pos_activity)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), types AS (
    SELECT 'fact_daily_sales' AS table_name, column_name, column_type FROM (DESCRIBE fact_daily_sales)
    UNION ALL
    SELECT 'fact_pos_activity', column_name, column_type FROM (DESCRIBE fact_pos_activity)
), frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
), assessed AS (
    SELECT *, cell IS NOT NULL AND NOT (column_type = 'DOUBLE' AND cell LIKE '%nan') AS present,
           CASE WHEN column_type = 'VARCHAR' THEN length(cell)
                WHEN column_type IN ('BIGINT', 'DOUBLE') THEN TRY_CAST(cell AS DOUBLE) END AS extent
    FROM types LEFT JOIN frequencies USING (table_name, column_name)
    WHERE column_name NOT IN ('row_id', 'loaded_at')
)
SELECT table_name, column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (NOT present), 0) AS BIGINT) AS missing_count,
       count(*) FILTER (present) AS distinct_count,
       coalesce(max(n) FILTER (present), 0) AS top_count,
       min(extent) FILTER (present) AS min_value, max(extent) FILTER (present) AS max_value
FROM assessed GROUP BY ALL
