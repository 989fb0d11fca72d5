WITH latest AS (
    SELECT * FROM fact_daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id, sale_date)
), directory AS (
    SELECT dc_id, region FROM dim_distribution_centers
    QUALIFY row_id = max(row_id) OVER (PARTITION BY dc_id)
), placed AS (
    SELECT coalesce(r.region, 'UNKNOWN') AS place, strftime(sale_date, '%Y-%m') AS period, latest.*
    FROM latest LEFT JOIN directory d USING (dc_id) LEFT JOIN cfg_regions r ON r.region = d.region
), sums AS (
    SELECT place, period,
           coalesce(sum(revenue_cop), 0) AS revenue,
           coalesce(sum(discount_cop), 0) + coalesce(sum(cogs_cop), 0) AS costs,
           coalesce(sum(orders_cancelled), 0) AS cancelled,
           coalesce(sum(orders_delivered), 0) AS delivered,
           coalesce(sum(returns_units), 0) AS returned,
           coalesce(sum(units_sold), 0) AS sold
    FROM placed GROUP BY ROLLUP (place, period) HAVING count(*) > 0
)
SELECT coalesce(place, 'ALL') AS region, coalesce(period, 'ALL') AS sale_month,
       revenue AS revenue_cop, revenue - costs AS margin_cop,
       (revenue - costs) / nullif(revenue, 0) AS margin_rate,
       cancelled / nullif(cancelled + delivered, 0) AS cancel_rate,
       returned / nullif(sold, 0) AS return_rate
FROM sums
