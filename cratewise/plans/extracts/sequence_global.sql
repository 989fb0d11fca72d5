SELECT row_id, dc_id, row_number() OVER (PARTITION BY dc_id ORDER BY row_id) AS seq_in_group,
       row_number() OVER (ORDER BY dc_id NULLS LAST, row_id) AS seq_global,
       printf('PUR-%04d', seq_global) AS purchase_code
FROM fact_pos_activity
