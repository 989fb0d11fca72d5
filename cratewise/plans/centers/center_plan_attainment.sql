WITH targets AS (
    SELECT region,
           planned_dcs * (SELECT count(*) FROM dim_distribution_centers)
               / greatest(sum(planned_dcs) OVER (), 1) AS planned
    FROM cfg_regions
)
SELECT region, planned, count(row_id) AS centers, count(row_id) / nullif(planned, 0) AS attainment
FROM targets LEFT JOIN dim_distribution_centers USING (region) GROUP BY region, planned
