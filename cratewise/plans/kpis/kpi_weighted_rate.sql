WITH sales AS (
    SELECT *, orders_delivered > 0 AND NOT isnan(fill_rate_pct) AS rated
    FROM fact_daily_sales WHERE sale_date IS NOT NULL
)
SELECT dc_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
       CAST(coalesce(sum(orders_delivered) FILTER (rated), 0) AS BIGINT) AS weighted_orders,
       sum(fill_rate_pct * orders_delivered) FILTER (rated)
           / sum(orders_delivered) FILTER (rated) AS fill_rate_pct
FROM sales GROUP BY ALL
