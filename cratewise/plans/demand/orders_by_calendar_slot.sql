WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
)
SELECT year(sale_date) AS sale_year, month(sale_date) AS sale_month,
       isodow(sale_date) - 1 AS sale_weekday,
       count(*) AS center_days, avg(orders_delivered) AS mean_orders
FROM latest WHERE orders_delivered IS NOT NULL GROUP BY ALL
