SELECT row_id, dc_code, unnest(generate_series(1, dock_count)) AS dock_no
FROM dim_distribution_centers WHERE dock_count BETWEEN 1 AND 48
