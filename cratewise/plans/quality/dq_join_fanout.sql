WITH repeated AS (
    SELECT dc_id, count(*) AS dimension_rows, count(DISTINCT region) AS regions
    FROM dim_distribution_centers GROUP BY dc_id HAVING count(*) > 1
)
SELECT r.*,
       (SELECT count(*) FROM fact_daily_sales s WHERE s.dc_id = r.dc_id) AS sales_rows,
       (SELECT count(*) FROM fact_pos_activity a WHERE a.dc_id = r.dc_id) AS purchase_rows,
       coalesce((SELECT sum(revenue_cop) FROM fact_daily_sales s WHERE s.dc_id = r.dc_id), 0)
           * (dimension_rows - 1) AS surplus_revenue_cop,
       coalesce((SELECT sum(ticket_value_cop) FROM fact_pos_activity a WHERE a.dc_id = r.dc_id), 0)
           * (dimension_rows - 1) AS surplus_value_cop
FROM repeated r
