SELECT row_id, pos_id, activity_date,
       row_number() OVER (PARTITION BY pos_id ORDER BY activity_date NULLS LAST, row_id) AS purchase_no
FROM fact_pos_activity
