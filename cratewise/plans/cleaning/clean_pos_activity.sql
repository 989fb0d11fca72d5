WITH ranked AS (
    SELECT *, min(row_id) OVER (
        PARTITION BY activity_date, pos_id, dc_id, region, channel, brand, category,
                     units_purchased, ticket_value_cop, promo_applied, sku_count) AS first_row_id
    FROM fact_pos_activity
)
SELECT row_id, b.brand, l.label AS channel, b.category,
       CASE WHEN row_id > first_row_id THEN 'resent'
            WHEN activity_date IS NULL THEN 'null_date'
            WHEN region IS NULL OR region NOT IN (SELECT region FROM cfg_regions) THEN 'orphan_region'
            WHEN dc_id IS NULL
              OR dc_id NOT IN (SELECT dc_id FROM dim_distribution_centers) THEN 'unknown_center'
            WHEN b.brand IS NULL THEN 'unknown_brand'
            WHEN units_purchased IS NULL OR units_purchased < 1 THEN 'bad_units'
            ELSE 'ok' END AS status
FROM ranked a
LEFT JOIN cfg_brands b ON lower(b.brand) = nfc_normalize(lower(trim(a.brand, ' ')))
LEFT JOIN (SELECT label FROM cfg_labels WHERE kind = 'channel') l
       ON lower(l.label) = nfc_normalize(lower(trim(a.channel, ' ')))
