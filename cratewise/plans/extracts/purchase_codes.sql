SELECT row_id, coalesce(prefix, 'OTHER') AS region_prefix,
       coalesce(b.category, 'OTHER') AS brand_category
FROM fact_pos_activity LEFT JOIN cfg_regions USING (region) LEFT JOIN cfg_brands b USING (brand)
