SELECT row_id, dc_id, sale_date, units_sold, revenue_cop, fill_rate_pct FROM fact_daily_sales
WHERE sale_date IS NOT NULL AND NOT isnan(revenue_cop) AND NOT isnan(fill_rate_pct)
