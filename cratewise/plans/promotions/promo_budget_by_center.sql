WITH supplied AS (
    SELECT promo_id, budget_cop, dc_id, sum(units_purchased) AS units
    FROM fact_pos_activity a
    JOIN fact_trade_promos p
      ON activity_date BETWEEN start_date AND end_date AND p.region IN ('ALL', a.region)
     AND target_channel IN ('ALL', channel) AND target_brand IN ('ALL', a.brand)
    WHERE dc_id IS NOT NULL AND units_purchased > 0 AND NOT isnan(budget_cop) GROUP BY ALL
), shares AS (
    SELECT dc_id, units / sum(units) OVER (PARTITION BY promo_id) * budget_cop AS amount FROM supplied
)
SELECT dc_id, count(*) AS promotions, sum(amount) AS allocated_cop FROM shares GROUP BY dc_id
