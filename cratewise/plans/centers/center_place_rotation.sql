WITH dealt AS (
    SELECT row_id, dc_id, region,
           places[(row_number() OVER (PARTITION BY region ORDER BY row_id) - 1) % len(places) + 1]
               AS place
    FROM dim_distribution_centers JOIN cfg_regions USING (region)
)
SELECT row_id, dc_id, region, place.department, place.city FROM dealt
