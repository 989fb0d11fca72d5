WITH restored AS (
    SELECT c.* REPLACE (
        coalesce(r.region, c.region) AS region,
        coalesce('DC-' || prefix || '-' || repeat('0', 7 - length(dc_code)) || dc_code[4:], dc_id)
            AS dc_id)
    FROM dim_distribution_centers c
    LEFT JOIN cfg_regions r ON regexp_full_match(dc_code, prefix || '[0-9]+')
), placed AS (
    SELECT c.*, latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max AS inside
    FROM restored c LEFT JOIN cfg_regions r ON r.region = c.region
)
SELECT row_id, dc_code, dc_id, region, label AS dc_type,
       CASE WHEN opened_date <= DATE '2026-04-13' THEN opened_date END AS opened_date,
       CASE WHEN inside THEN latitude END AS latitude,
       CASE WHEN inside THEN longitude END AS longitude,
       CASE WHEN dock_count BETWEEN 1 AND 48 THEN dock_count END AS dock_count
FROM placed
LEFT JOIN cfg_labels ON kind = 'dc_type' AND lower(label) = nfc_normalize(lower(trim(dc_type, ' ')))
