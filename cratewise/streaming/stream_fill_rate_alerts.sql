WITH low AS (
    SELECT dc_id, sale_date, fill_rate_pct,
           sale_date - CAST(dense_rank() OVER (PARTITION BY dc_id ORDER BY sale_date) AS INTEGER) AS spell
    FROM fact_daily_sales
    WHERE sale_date IS NOT NULL AND fill_rate_pct >= 0 AND fill_rate_pct < 0.9 AND NOT isnan(fill_rate_pct)
)
SELECT dc_id, min(sale_date) AS first_day, max(sale_date) AS last_day,
       count(DISTINCT sale_date) AS low_days, min(fill_rate_pct) AS min_fill_rate
FROM low GROUP BY dc_id, spell HAVING low_days >= 3
