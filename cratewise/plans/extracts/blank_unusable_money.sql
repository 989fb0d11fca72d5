SELECT row_id, dc_id, sale_date, units_sold,
       CASE WHEN usable THEN revenue_cop END AS revenue_cop,
       CASE WHEN usable THEN discount_cop END AS discount_cop,
       CASE WHEN usable THEN cogs_cop END AS cogs_cop
FROM (
    SELECT *, (revenue_cop < 0 OR (revenue_cop = 0 AND units_sold > 0)) IS NOT TRUE AS usable
    FROM fact_daily_sales
)
