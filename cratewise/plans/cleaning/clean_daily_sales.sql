SELECT row_id, dc_id, sale_date,
       CASE WHEN sale_date IS NULL THEN 'null_date'
            WHEN row_id < max(row_id) OVER (PARTITION BY dc_id, sale_date) THEN 'superseded'
            WHEN dc_id NOT IN (SELECT dc_id FROM dim_distribution_centers) THEN 'unknown_center'
            WHEN orders_delivered IS NULL OR units_sold IS NULL
              OR orders_delivered < 0 OR units_sold < 0 THEN 'bad_counts'
            WHEN revenue_cop IS NULL OR revenue_cop < 0
              OR (revenue_cop = 0 AND units_sold > 0) THEN 'bad_revenue'
            WHEN fill_rate_pct NOT BETWEEN 0 AND 1 AND NOT isnan(fill_rate_pct) THEN 'bad_fill_rate'
            ELSE 'ok' END AS status
FROM fact_daily_sales
