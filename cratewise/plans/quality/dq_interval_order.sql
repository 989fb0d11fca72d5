SELECT row_id, promo_id, start_date, end_date, start_date - end_date AS days_inverted
FROM fact_trade_promos WHERE end_date < start_date
