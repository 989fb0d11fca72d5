WITH centers AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (region IS NULL) AS null_region,
           count(*) FILTER (opened_date > DATE '2026-04-13') AS future_date,
           count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_coordinates,
           count(*) FILTER (copies > 1) AS duplicate_id,
           count(*) FILTER (label <> dc_type) AS wrong_case,
           count(*) FILTER (dock_count NOT BETWEEN 1 AND 48) AS dock_outlier
    FROM (SELECT *, count(*) OVER (PARTITION BY dc_id) AS copies FROM dim_distribution_centers)
    LEFT JOIN cfg_labels ON kind = 'dc_type' AND lower(label) = lower(dc_type)
), sales AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (revenue_cop = 0 AND units_sold > 0) AS zero_revenue,
           count(*) FILTER (revenue_cop < 0) AS negative_revenue,
           count(*) FILTER (sale_date IS NULL) AS null_date,
           count(*) FILTER (fill_rate_pct NOT BETWEEN 0 AND 1 AND NOT isnan(fill_rate_pct))
               AS bad_fill_rate
    FROM fact_daily_sales
), purchases AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (a.brand <> b.brand) AS wrong_case,
           count(*) FILTER (units_purchased < 1) AS bad_units,
           count(region) FILTER (region NOT IN (SELECT region FROM cfg_regions)) AS orphan_region,
           count(dc_id) FILTER (dc_id NOT IN (SELECT dc_id FROM dim_distribution_centers))
               AS unknown_center
    FROM fact_pos_activity a LEFT JOIN cfg_brands b ON lower(b.brand) = lower(a.brand)
), promotions AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (end_date < start_date) AS inverted_period,
           count(*) FILTER (discount_type = 'percentage' AND discount_value > 100)
               AS impossible_discount,
           count(*) FILTER (promo_name IS NULL) AS null_name
    FROM fact_trade_promos
), counts AS (
    SELECT 'dim_distribution_centers' AS table_name, *
    FROM centers UNPIVOT (violations FOR rule_name IN (* EXCLUDE (rows_checked)))
    UNION ALL SELECT 'fact_daily_sales', *
    FROM sales UNPIVOT (violations FOR rule_name IN (* EXCLUDE (rows_checked)))
    UNION ALL SELECT 'fact_pos_activity', *
    FROM purchases UNPIVOT (violations FOR rule_name IN (* EXCLUDE (rows_checked)))
    UNION ALL SELECT 'fact_trade_promos', *
    FROM promotions UNPIVOT (violations FOR rule_name IN (* EXCLUDE (rows_checked)))
)
SELECT table_name, rule_name, rows_checked, violations,
       violations / nullif(rows_checked, 0) AS violation_rate
FROM counts
