SELECT lower(brand) AS lower_brand, count(DISTINCT brand) AS spellings, count(*) AS purchases
FROM fact_pos_activity WHERE brand IS NOT NULL GROUP BY ALL
