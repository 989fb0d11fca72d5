WITH slots AS (
    SELECT photo_id, label FROM shelf_labels JOIN shelf_photos USING (photo_id)
    WHERE shelf_no BETWEEN 1 AND shelves AND slot_no BETWEEN 1 AND slots_per_shelf
    QUALIFY row_number() OVER (PARTITION BY photo_id, shelf_no, slot_no ORDER BY label_id DESC) = 1),
stockouts AS (
    SELECT p.photo_id, p.pos_id, p.taken_at::DATE AS day, b.brand
    FROM shelf_photos p JOIN cfg_brands b ON list_contains(p.listed_brands, b.brand)
    WHERE p.taken_at IS NOT NULL
      AND p.shelves * p.slots_per_shelf = (
          SELECT count(*) FROM slots s
          WHERE s.photo_id = p.photo_id AND (label IN ('OTHER', 'EMPTY') OR label IN (SELECT brand FROM cfg_brands)))
      AND NOT EXISTS (SELECT 1 FROM slots s WHERE s.photo_id = p.photo_id AND s.label = b.brand)),
traced AS (
    SELECT s.photo_id, s.brand, a.activity_date AS last_purchase_date, a.dc_id,
           coalesce(sum(ticket_value_cop) FILTER (activity_date >= day - 28) OVER (PARTITION BY s.photo_id, s.brand), 0) / 28
               AS daily_loss_cop
    FROM stockouts s LEFT JOIN fact_pos_activity a
        ON a.pos_id = s.pos_id AND a.brand = s.brand AND a.units_purchased > 0 AND a.activity_date < s.day
    QUALIFY row_number() OVER (PARTITION BY s.photo_id, s.brand ORDER BY activity_date DESC, row_id DESC) = 1),
reports AS (
    SELECT dc_id, sale_date AS last_purchase_date, fill_rate_pct FROM fact_daily_sales
    QUALIFY row_number() OVER (PARTITION BY dc_id, sale_date ORDER BY row_id DESC) = 1)
SELECT photo_id, brand, daily_loss_cop, last_purchase_date, dc_id,
       CASE WHEN fill_rate_pct BETWEEN 0 AND 1 THEN fill_rate_pct END AS fill_rate_pct
FROM traced LEFT JOIN reports USING (dc_id, last_purchase_date)
