SELECT row_id, dc_id, sale_date,
       round_even(revenue_cop / nullif(units_sold, 0), 0) AS unit_price_cop,
       round_even(discount_cop / nullif(revenue_cop, 0) * 1000, 0) / 1000 AS discount_pct
FROM fact_daily_sales
