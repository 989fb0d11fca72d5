SELECT row_id, dc_id, sale_date,
       CASE WHEN isnan(fill_rate_pct) THEN NULL WHEN fill_rate_pct < 0 THEN 0
            WHEN fill_rate_pct > 1 THEN 1 ELSE fill_rate_pct END AS fill_rate_pct,
       CASE WHEN revenue_cop < 0 THEN 0 ELSE revenue_cop END AS revenue_cop
FROM fact_daily_sales
