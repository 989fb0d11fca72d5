SELECT row_id, a.brand, a.category, b.category AS expected_category
FROM fact_pos_activity a JOIN cfg_brands b ON b.brand = a.brand
WHERE a.category <> b.category
