WITH assessed AS (
    SELECT *, end_date - start_date + 1 AS days FROM fact_trade_promos
    WHERE start_date <= end_date AND start_date - 28 >= DATE '2025-10-01'
      AND end_date <= DATE '2026-04-13'
), daily AS (
    SELECT promo_id, days, budget_cop,
           coalesce(sum(units_purchased) FILTER (activity_date < start_date), 0) / 28 AS baseline,
           coalesce(sum(units_purchased) FILTER (activity_date >= start_date), 0) / days AS promoted
    FROM assessed p
    LEFT JOIN fact_pos_activity a
           ON activity_date BETWEEN start_date - 28 AND end_date AND units_purchased > 0
          AND p.region IN ('ALL', a.region) AND target_channel IN ('ALL', channel)
          AND target_brand IN ('ALL', a.brand)
    GROUP BY promo_id, days, budget_cop
)
SELECT promo_id, baseline AS baseline_daily_units, promoted AS promo_daily_units,
       promoted / nullif(baseline, 0) - 1 AS uplift, (promoted - baseline) * days AS extra_units,
       CASE WHEN extra_units > 0 AND NOT isnan(budget_cop) THEN budget_cop / extra_units END
           AS cost_per_extra_unit
FROM daily
