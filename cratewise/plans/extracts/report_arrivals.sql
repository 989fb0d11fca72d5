SELECT row_id, dc_id, sale_date, CAST(loaded_at AS DATE) AS loaded_date,
       CAST(date_trunc('month', loaded_at) AS DATE) AS booked_month,
       loaded_date - sale_date AS delay_days
FROM fact_daily_sales
