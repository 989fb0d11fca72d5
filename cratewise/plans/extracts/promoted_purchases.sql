SELECT row_id, activity_date, pos_id, dc_id, ticket_value_cop, brand FROM fact_pos_activity
WHERE promo_applied AND region = (SELECT arg_min(region, region_no) FROM cfg_regions)
  AND brand IN (SELECT brand FROM cfg_brands)
