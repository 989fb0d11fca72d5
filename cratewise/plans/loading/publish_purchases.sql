SELECT * FROM fact_pos_activity
