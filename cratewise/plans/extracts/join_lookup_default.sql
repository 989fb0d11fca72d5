WITH directory AS (
    SELECT dc_id, region FROM dim_distribution_centers
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id)
), placed AS (
    SELECT row_id, a.dc_id, a.region, d.dc_id IS NOT NULL AS "matched",
           CASE WHEN d.dc_id IS NOT NULL THEN d.region
                ELSE (SELECT arg_min(region, region_no) FROM cfg_regions) END AS center_region
    FROM fact_pos_activity a LEFT JOIN directory d ON d.dc_id = a.dc_id
)
SELECT * EXCLUDE (region), coalesce(region = center_region, false) AS region_agrees FROM placed
