WITH latest AS (
    SELECT *, revenue_cop IS NULL OR revenue_cop <= 0 AS bad
    FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
)
SELECT dc_id, count(*) FILTER (bad) AS bad_rows,
       CAST(sum(units_sold) FILTER (bad) AS BIGINT) AS bad_units,
       median(revenue_cop / units_sold) FILTER (NOT bad) AS median_unit_price,
       bad_units * median_unit_price AS estimated_revenue_cop
FROM latest WHERE units_sold > 0 GROUP BY dc_id HAVING bad_rows > 0
