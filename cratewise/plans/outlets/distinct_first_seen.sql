SELECT pos_id, min(row_id) AS first_row_id, row_number() OVER (ORDER BY min(row_id)) AS outlet_no
FROM fact_pos_activity GROUP BY pos_id
