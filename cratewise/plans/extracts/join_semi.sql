SELECT row_id, activity_date, pos_id, dc_id, ticket_value_cop FROM fact_pos_activity
WHERE dc_id IN (SELECT dc_id FROM dim_distribution_centers JOIN cfg_regions USING (region) WHERE is_24h)
