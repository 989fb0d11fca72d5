SELECT promo_id, count(a.row_id) AS purchases,
       CAST(coalesce(sum(units_purchased), 0) AS BIGINT) AS units,
       coalesce(sum(ticket_value_cop), 0) AS value_cop
FROM fact_trade_promos p
LEFT JOIN fact_pos_activity a
       ON activity_date BETWEEN start_date AND end_date AND p.region IN ('ALL', a.region)
      AND target_channel IN ('ALL', channel) AND target_brand IN ('ALL', a.brand)
GROUP BY promo_id
