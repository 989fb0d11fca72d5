SELECT CAST(generate_series AS DATE) AS sale_date, count(row_id) AS reports
FROM generate_series(DATE '2024-01-01', DATE '2026-04-13', INTERVAL 1 DAY)
LEFT JOIN fact_daily_sales s ON s.sale_date = CAST(generate_series AS DATE)
GROUP BY generate_series
