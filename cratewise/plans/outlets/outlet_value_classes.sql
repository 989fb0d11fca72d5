WITH outlets AS (
    SELECT pos_id, sum(ticket_value_cop) AS value_cop
    FROM fact_pos_activity WHERE ticket_value_cop > 0 GROUP BY pos_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS value_rank, sum(value_cop) OVER best_first AS so_far,
           sum(value_cop) OVER () AS total
    FROM outlets WINDOW best_first AS (ORDER BY value_cop DESC, pos_id)
)
SELECT pos_id, value_cop, value_rank, so_far / total AS cumulative_share,
       CASE WHEN 5 * (so_far - value_cop) < 4 * total THEN 'A'
            WHEN 20 * (so_far - value_cop) < 19 * total THEN 'B' ELSE 'C' END AS value_class
FROM ranked
