WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
), points AS (
    SELECT dc_id, isodow(sale_date) - 1 AS wd, month(sale_date) AS mo,
           sale_date - DATE '2024-01-01' AS x, orders_delivered AS y
    FROM latest WHERE orders_delivered IS NOT NULL
), lines AS (
    SELECT dc_id, regr_intercept(y, x) AS trend_start, regr_slope(y, x) AS trend_per_day,
           count(*) AS fitted_days
    FROM points GROUP BY dc_id HAVING count(*) >= 2
), ratios AS (
    SELECT dc_id, wd, mo, y / (trend_start + trend_per_day * x) AS ratio
    FROM points JOIN lines USING (dc_id) WHERE trend_start + trend_per_day * x > 0.000001
), weekdays AS (
    SELECT dc_id, wd, avg(ratio) AS factor FROM ratios GROUP BY ALL
), factors AS (
    SELECT dc_id, 'weekday' AS kind, wd AS position, factor FROM weekdays
    UNION ALL
    SELECT dc_id, 'month', mo, avg(ratio / nullif(factor, 0))
    FROM ratios JOIN weekdays USING (dc_id, wd) GROUP BY dc_id, mo
), slots AS (
    SELECT *, 'weekday' AS kind, unnest(generate_series(0, 6)) AS position FROM lines
    UNION ALL SELECT *, 'month', unnest(generate_series(1, 12)) FROM lines
)
SELECT dc_id, kind, position, coalesce(factor, 1) AS factor, trend_start, trend_per_day, fitted_days
FROM slots LEFT JOIN factors USING (dc_id, kind, position)
