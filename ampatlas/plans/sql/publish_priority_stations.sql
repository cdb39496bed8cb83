SELECT printf('CS%03d', row_number() OVER (ORDER BY sessions_per_evse DESC, station_id)) AS station_label,
       municipality, sessions_per_evse, kwh_per_kw, land_cover, road_number, road_category, road_distance_m
FROM station_context JOIN (SELECT station_id, kwh_per_kw FROM analysed_stations) USING (station_id)
WHERE is_priority
