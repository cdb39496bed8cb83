SELECT parking_type, lower(replace(parking_type, '_', ' ')) AS english_label,
       count(*) AS stations, 100 * stations / sum(stations) OVER () AS station_pct
FROM analysed_stations JOIN station_amenities USING (station_id) GROUP BY parking_type
