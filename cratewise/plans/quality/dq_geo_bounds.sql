SELECT row_id, dc_id, c.region, latitude, longitude,
       CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_coordinates'
            WHEN latitude NOT BETWEEN lat_min AND lat_max
              OR longitude NOT BETWEEN lon_min AND lon_max THEN 'outside_box' END AS reason
FROM dim_distribution_centers c LEFT JOIN cfg_regions r ON r.region = c.region
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND reason IS NOT NULL
