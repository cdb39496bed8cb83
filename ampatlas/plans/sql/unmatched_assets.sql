SELECT asset_id, station_id, city, CASE WHEN x IS NULL THEN 'no_point' ELSE 'no_district' END AS reason,
       CASE WHEN x IS NOT NULL THEN round(latitude, 6) END AS latitude,
       CASE WHEN x IS NOT NULL THEN round(longitude, 6) END AS longitude
FROM assign_territory JOIN asset_registry USING (asset_id)
WHERE district IS NULL
