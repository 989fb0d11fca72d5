SELECT coalesce(strftime(activity_date, '%Y-%m'), 'UNKNOWN') AS activity_month, status,
       count(*) AS purchases, coalesce(sum(ticket_value_cop), 0) AS value_cop
FROM (
    SELECT *,
           CASE WHEN activity_date IS NULL THEN 'null_date'
                WHEN region IS NULL
                  OR region NOT IN (SELECT region FROM cfg_regions) THEN 'orphan_region'
                WHEN dc_id IS NULL
                  OR dc_id NOT IN (SELECT dc_id FROM dim_distribution_centers) THEN 'unknown_center'
                WHEN units_purchased IS NULL OR units_purchased < 1 THEN 'bad_units'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * EXCLUDE (row_id, loaded_at) FROM fact_pos_activity)
)
GROUP BY ALL
