WITH items AS (
    SELECT DISTINCT pos_id, activity_date, brand FROM fact_pos_activity
    WHERE activity_date IS NOT NULL AND brand IN (SELECT brand FROM cfg_brands)
), singles AS (
    SELECT brand, count(*) AS baskets FROM items GROUP BY brand
), pairs AS (
    SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS baskets_both
    FROM items a JOIN items b USING (pos_id, activity_date) WHERE a.brand < b.brand GROUP BY ALL
)
SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b,
       baskets_both / a.baskets / b.baskets
           * (SELECT count(DISTINCT (pos_id, activity_date)) FROM items) AS lift
FROM pairs JOIN singles a ON a.brand = brand_a JOIN singles b ON b.brand = brand_b
