SELECT 'dim_distribution_centers' AS table_name, row_id,
       count(*) OVER same AS copies, min(row_id) OVER same AS first_row_id
FROM dim_distribution_centers WINDOW same AS (PARTITION BY dc_id) QUALIFY copies > 1
UNION ALL
SELECT 'fact_daily_sales', row_id, count(*) OVER report AS copies, min(row_id) OVER report
FROM fact_daily_sales WHERE sale_date IS NOT NULL
WINDOW report AS (PARTITION BY dc_id, sale_date) QUALIFY copies > 1
UNION ALL
SELECT 'fact_pos_activity', row_id, count(*) OVER purchase AS copies, min(row_id) OVER purchase
FROM fact_pos_activity
WINDOW purchase AS (PARTITION BY activity_date, pos_id, dc_id, region, channel, brand, category,
                                 units_purchased, ticket_value_cop, promo_applied, sku_count)
QUALIFY copies > 1
