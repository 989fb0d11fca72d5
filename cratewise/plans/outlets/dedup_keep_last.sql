SELECT pos_id, row_id, activity_date, dc_id, region, channel
FROM fact_pos_activity QUALIFY row_id = max(row_id) OVER (PARTITION BY pos_id)
