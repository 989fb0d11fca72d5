SELECT row_id, dc_id, printf('SITE-%d-%03d', year(opened_date), row_id) AS asset_tag
FROM dim_distribution_centers
