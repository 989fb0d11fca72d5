WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
), points AS (
    SELECT dc_id, isodow(sale_date) AS wd, month(sale_date) AS mo,
           sale_date - DATE '2026-03-16' AS x, orders_delivered AS y
    FROM latest WHERE orders_delivered IS NOT NULL
), lines AS (
    SELECT dc_id, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM points WHERE x <= 0 GROUP BY dc_id HAVING count(*) >= 2
), ratios AS (
    SELECT dc_id, wd, mo, y / (a + b * x) AS ratio
    FROM points JOIN lines USING (dc_id) WHERE x <= 0 AND a + b * x > 0.000001
), weekdays AS (
    SELECT dc_id, wd, avg(ratio) AS by_weekday FROM ratios GROUP BY ALL
), months AS (
    SELECT dc_id, mo, avg(ratio / nullif(by_weekday, 0)) AS by_month
    FROM ratios JOIN weekdays USING (dc_id, wd) GROUP BY ALL
), ahead AS (
    SELECT *, DATE '2026-03-16' + CAST(x AS INTEGER) AS forecast_date,
           isodow(forecast_date) AS wd, month(forecast_date) AS mo
    FROM (SELECT *, unnest(generate_series(1, 28)) AS x FROM lines)
)
SELECT dc_id, forecast_date,
       (a + b * x) * coalesce(by_weekday, 1) * coalesce(by_month, 1) AS forecast,
       y AS actual, abs(forecast - y) AS abs_error
FROM ahead
LEFT JOIN weekdays USING (dc_id, wd)
LEFT JOIN months USING (dc_id, mo)
LEFT JOIN (SELECT dc_id, x, y FROM points) USING (dc_id, x)
