SELECT row_id, dc_id, sale_date,
       CASE WHEN fill_rate_pct BETWEEN 0.95 AND 1 THEN 'good'
            WHEN fill_rate_pct BETWEEN 0.9 AND 1 THEN 'fair'
            WHEN fill_rate_pct BETWEEN 0 AND 1 THEN 'low' END AS service_level
FROM fact_daily_sales
