SELECT dc_id, CAST(coalesce(sum(orders_delivered), 0) AS BIGINT) AS total_orders,
       coalesce(sum(revenue_cop), 0) AS total_revenue_cop,
       round_even(total_revenue_cop / greatest(total_orders, 1), 0) AS avg_ticket_cop
FROM fact_daily_sales GROUP BY dc_id
