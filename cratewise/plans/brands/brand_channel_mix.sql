WITH spelt AS (
    SELECT coalesce(r.region, 'OTHER') AS own_region, coalesce(l.label, 'OTHER') AS own_channel,
           coalesce(b.brand, 'OTHER') AS brand, pos_id, coalesce(ticket_value_cop, 0) AS amount
    FROM fact_pos_activity a
    LEFT JOIN cfg_regions r ON lower(r.region) = lower(a.region)
    LEFT JOIN (SELECT label FROM cfg_labels WHERE kind = 'channel') l
           ON lower(l.label) = lower(a.channel)
    LEFT JOIN cfg_brands b ON lower(b.brand) = lower(a.brand)
), in_markets AS (
    SELECT *, unnest([own_channel, 'ALL']) AS channel
    FROM (SELECT *, unnest([own_region, 'ALL']) AS region FROM spelt)
), markets AS (
    SELECT region, channel, sum(amount) AS market_value, count(DISTINCT pos_id) AS market_outlets
    FROM in_markets GROUP BY ALL
), brands AS (
    SELECT region, channel, brand, sum(amount) AS value_cop, count(DISTINCT pos_id) AS outlets
    FROM in_markets GROUP BY ALL
)
SELECT region, channel, brand, value_cop, value_cop / nullif(market_value, 0) AS value_share,
       outlets, outlets / market_outlets AS outlet_reach
FROM brands JOIN markets USING (region, channel)
