SELECT r.region AS target_region, count(row_id) AS purchases,
       CAST(coalesce(sum(units_purchased), 0) AS BIGINT) AS units
FROM cfg_regions r LEFT JOIN fact_pos_activity a ON a.region = r.region GROUP BY ALL
UNION ALL
SELECT 'ALL', count(*), CAST(coalesce(sum(units_purchased), 0) AS BIGINT) FROM fact_pos_activity
