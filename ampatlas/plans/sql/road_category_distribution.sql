SELECT category AS road_category, category AS english_label,
       count(*) AS stations, 100 * stations / sum(stations) OVER () AS station_pct
FROM analysed_stations JOIN nearest_road USING (station_id) GROUP BY category
