SELECT row_id, activity_date, pos_id, ticket_value_cop FROM fact_pos_activity
QUALIFY row_number() OVER (ORDER BY activity_date NULLS LAST, row_id) <= 7 * count(*) OVER () // 10
