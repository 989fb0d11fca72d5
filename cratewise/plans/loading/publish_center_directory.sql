SELECT * FROM dim_distribution_centers QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id)
