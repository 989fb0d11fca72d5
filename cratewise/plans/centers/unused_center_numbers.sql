SELECT center_no FROM (SELECT row_number() OVER () AS center_no FROM dim_distribution_centers)
EXCEPT
SELECT TRY_CAST(regexp_extract(dc_id, '-([0-9]+)$', 1) AS BIGINT) FROM dim_distribution_centers
