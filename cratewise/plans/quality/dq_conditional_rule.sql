SELECT 'fact_daily_sales' AS table_name, row_id, 'zero_revenue' AS rule_name
FROM fact_daily_sales WHERE units_sold > 0 AND revenue_cop = 0
UNION ALL
SELECT 'fact_pos_activity', row_id, 'zero_units'
FROM fact_pos_activity WHERE ticket_value_cop > 0 AND units_purchased = 0
UNION ALL
SELECT 'fact_trade_promos', row_id, 'impossible_discount'
FROM fact_trade_promos WHERE discount_type = 'percentage' AND discount_value > 100
