WITH purchases AS (
    SELECT *, CASE WHEN activity_date >= DATE '2025-12-01' THEN date_trunc('week', activity_date)::DATE END AS week_start
    FROM fact_pos_activity WHERE activity_date IS NOT NULL AND region IN (SELECT region FROM cfg_regions)),
numbers AS (
    SELECT region, week_start, unnest(['units_purchased', 'ticket_value_cop', 'sku_count']) AS column_name,
           unnest([units_purchased, ticket_value_cop, sku_count]) AS value
    FROM purchases),
sorted AS (
    SELECT region, column_name, list(value ORDER BY value) AS baseline
    FROM numbers WHERE week_start IS NULL AND value IS NOT NULL GROUP BY ALL),
deciles AS (SELECT region, column_name, [baseline[(len(baseline) * k + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted),
binned AS (
    SELECT region, week_start, column_name,
           CASE WHEN value IS NOT NULL THEN coalesce(len([c FOR c IN cuts IF c < value]), 0)::VARCHAR END AS bin
    FROM numbers LEFT JOIN deciles USING (region, column_name)
    UNION ALL
    SELECT region, week_start, unnest(['channel', 'brand', 'category', 'promo_applied']),
           unnest([channel, brand, category, promo_applied::VARCHAR])
    FROM purchases),
counts AS (SELECT *, count(*) AS n FROM binned GROUP BY ALL),
weeks AS (
    SELECT DISTINCT region, week_start FROM purchases
    WHERE week_start IS NOT NULL AND region IN (SELECT region FROM purchases WHERE week_start IS NULL)),
paired AS (
    SELECT w.region, w.week_start, column_name, bin,
           sum(n) FILTER (c.week_start IS NOT NULL) AS in_week, sum(n) FILTER (c.week_start IS NULL) AS in_baseline
    FROM weeks w JOIN counts c ON c.region = w.region AND coalesce(c.week_start, w.week_start) = w.week_start
    GROUP BY ALL),
shares AS (
    SELECT *, greatest(in_week / sum(in_week) OVER cell, 0.0001) AS p,
           greatest(in_baseline / sum(in_baseline) OVER cell, 0.0001) AS q
    FROM paired WINDOW cell AS (PARTITION BY region, week_start, column_name))
SELECT region, week_start, column_name, sum(in_week)::BIGINT AS purchases, sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY ALL
