WITH daily AS (
    SELECT pos_id, activity_date, dc_id
    FROM fact_pos_activity WHERE activity_date IS NOT NULL AND dc_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY pos_id, activity_date)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY pos_id ORDER BY activity_date)
            - row_number() OVER (PARTITION BY pos_id, dc_id ORDER BY activity_date) AS run
    FROM daily
), periods AS (
    SELECT pos_id, min(activity_date) AS valid_from, dc_id, count(*) AS purchase_days
    FROM runs GROUP BY pos_id, dc_id, run
)
SELECT pos_id, valid_from, dc_id,
       lead(valid_from) OVER (PARTITION BY pos_id ORDER BY valid_from) - 1 AS valid_to, purchase_days
FROM periods
