SELECT * FROM dim_distribution_centers WHERE dc_id IN (SELECT dc_id FROM fact_pos_activity)
QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id)
