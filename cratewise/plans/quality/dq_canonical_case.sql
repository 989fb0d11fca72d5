WITH cells AS (
    SELECT 'dim_distribution_centers' AS table_name, row_id, 'dc_type' AS column_name,
           dc_type AS found_value
    FROM dim_distribution_centers
    UNION ALL SELECT 'fact_pos_activity', row_id, 'channel', channel FROM fact_pos_activity
    UNION ALL SELECT 'fact_pos_activity', row_id, 'brand', brand FROM fact_pos_activity
), spellings AS (
    SELECT kind, label FROM cfg_labels UNION ALL SELECT 'brand', brand FROM cfg_brands
)
SELECT cells.*, label AS canonical_value
FROM cells JOIN spellings ON kind = column_name AND lower(label) = lower(found_value)
WHERE label <> found_value
