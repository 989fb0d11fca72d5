WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
), trials AS (
    SELECT *, unnest([DATE '2025-06-16', DATE '2025-09-15', DATE '2025-12-15', DATE '2026-03-16'])
                  AS cutoff
    FROM latest WHERE orders_delivered IS NOT NULL
), points AS (
    SELECT dc_id, cutoff, isodow(sale_date) AS wd, month(sale_date) AS mo,
           sale_date - cutoff AS x, orders_delivered AS y
    FROM trials
), lines AS (
    SELECT dc_id, cutoff, regr_intercept(y, x) AS a, regr_slope(y, x) AS b,
           avg(y) FILTER (x > -28) AS flat
    FROM points WHERE x <= 0 GROUP BY dc_id, cutoff HAVING count(*) FILTER (x > -28) >= 2
), ratios AS (
    SELECT dc_id, cutoff, wd, mo, y / (a + b * x) AS ratio
    FROM points JOIN lines USING (dc_id, cutoff) WHERE x <= 0 AND a + b * x > 0.000001
), weekdays AS (
    SELECT dc_id, cutoff, wd, avg(ratio) AS by_weekday FROM ratios GROUP BY ALL
), months AS (
    SELECT dc_id, cutoff, mo, avg(ratio / nullif(by_weekday, 0)) AS by_month
    FROM ratios JOIN weekdays USING (dc_id, cutoff, wd) GROUP BY ALL
)
SELECT dc_id, cutoff, count(*) AS scored_days,
       avg(abs((a + b * x) * coalesce(by_weekday, 1) * coalesce(by_month, 1) - y)) AS mae,
       avg(abs(flat - y)) AS flat_mae
FROM points
JOIN lines USING (dc_id, cutoff)
LEFT JOIN weekdays USING (dc_id, cutoff, wd)
LEFT JOIN months USING (dc_id, cutoff, mo)
WHERE x BETWEEN 1 AND 28 GROUP BY ALL
