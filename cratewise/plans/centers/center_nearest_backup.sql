WITH located AS (
    SELECT row_id, latitude AS lat, longitude AS lon, is_24h FROM dim_distribution_centers
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
), pairs AS (
    SELECT a.row_id, b.row_id AS backup_row_id,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
               AS distance_km
    FROM located a JOIN located b ON b.is_24h AND b.row_id <> a.row_id
    QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY round(distance_km, 9), b.row_id) = 1
)
SELECT row_id, backup_row_id, distance_km FROM located LEFT JOIN pairs USING (row_id)
