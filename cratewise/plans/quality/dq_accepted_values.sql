WITH regions AS (
    SELECT 'dim_distribution_centers' AS table_name, row_id, region FROM dim_distribution_centers
    UNION ALL SELECT 'fact_pos_activity', row_id, region FROM fact_pos_activity
    UNION ALL SELECT 'fact_trade_promos', row_id, region FROM fact_trade_promos WHERE region <> 'ALL'
)
SELECT table_name, row_id, 'region' AS column_name, region AS found_value
FROM regions WHERE region NOT IN (SELECT region FROM cfg_regions)
UNION ALL
SELECT 'fact_pos_activity', row_id, 'pos_id', pos_id
FROM fact_pos_activity
WHERE NOT regexp_full_match(right(pos_id, 7), '[0-9]{7}')
   OR left(pos_id, -7) NOT IN (SELECT 'POS-' || prefix || '-' FROM cfg_regions)
