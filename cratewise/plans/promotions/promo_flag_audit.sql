WITH matched AS (
    SELECT a.row_id FROM fact_pos_activity a
    JOIN fact_trade_promos p
      ON activity_date BETWEEN start_date AND end_date AND p.region IN ('ALL', a.region)
     AND target_channel IN ('ALL', channel) AND target_brand IN ('ALL', a.brand)
), audited AS (
    SELECT *, promo_applied IS TRUE AS flagged, row_id IN (SELECT row_id FROM matched) AS covered
    FROM fact_pos_activity WHERE dc_id IS NOT NULL
)
SELECT dc_id,
       count(*) FILTER (flagged AND covered) AS flagged_covered,
       count(*) FILTER (flagged AND NOT covered) AS flagged_uncovered,
       count(*) FILTER (NOT flagged AND covered) AS unflagged_covered,
       count(*) FILTER (NOT flagged AND NOT covered) AS unflagged_uncovered,
       coalesce(sum(ticket_value_cop) FILTER (flagged AND NOT covered), 0) AS unbacked_value_cop
FROM audited GROUP BY dc_id
