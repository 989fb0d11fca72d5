SELECT count(*) AS reports,
       CAST(coalesce(sum(orders_delivered), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units,
       coalesce(sum(revenue_cop), 0) AS total_revenue_cop
FROM fact_daily_sales
