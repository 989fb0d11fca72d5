SELECT row_id, dc_id, sale_date,
       CAST(trunc(units_sold / nullif(orders_delivered, 0)) AS BIGINT) AS units_per_order
FROM fact_daily_sales
