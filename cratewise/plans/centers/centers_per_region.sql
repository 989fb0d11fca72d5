SELECT r.region, count(row_id) AS centers
FROM cfg_regions r LEFT JOIN dim_distribution_centers c ON c.region = r.region GROUP BY ALL
