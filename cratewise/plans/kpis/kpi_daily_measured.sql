WITH grid AS (
    SELECT region,
           CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-04-13', INTERVAL 1 DAY)) AS DATE)
               AS kpi_date
    FROM cfg_regions
), latest AS (
    SELECT *, orders_delivered > 0 AND fill_rate_pct BETWEEN 0 AND 1 AS rated
    FROM fact_daily_sales
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
), totals AS (
    SELECT region, sale_date AS kpi_date, sum(orders_delivered) AS orders, sum(revenue_cop) AS revenue,
           sum(fill_rate_pct * orders_delivered) FILTER (rated)
               / sum(orders_delivered) FILTER (rated) AS fill_rate_pct
    FROM latest JOIN (SELECT DISTINCT dc_id, region FROM dim_distribution_centers) USING (dc_id)
    GROUP BY ALL
), dense AS (
    SELECT region, kpi_date, CAST(coalesce(orders, 0) AS BIGINT) AS total_orders,
           coalesce(revenue, 0) AS total_revenue_cop, fill_rate_pct
    FROM grid LEFT JOIN totals USING (region, kpi_date)
), firsts AS (
    SELECT region, pos_id, min(activity_date) AS first_day FROM fact_pos_activity GROUP BY ALL
)
SELECT d.*, d.total_revenue_cop / nullif(p.total_revenue_cop, 0) - 1 AS yoy_revenue_growth,
       (SELECT count(DISTINCT pos_id) FROM fact_pos_activity a
        WHERE a.region = d.region AND a.activity_date = d.kpi_date) AS active_pos,
       (SELECT count(*) FROM firsts f
        WHERE f.region = d.region AND f.first_day = d.kpi_date) AS new_pos
FROM dense d
LEFT JOIN dense p ON p.region = d.region AND p.kpi_date = CAST(d.kpi_date - INTERVAL 12 MONTH AS DATE)
