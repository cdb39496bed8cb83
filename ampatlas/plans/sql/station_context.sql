SELECT station_id, municipality, district, cluster, lisa_class, sessions_per_evse, is_priority,
       label_1 AS land_cover, method AS cover_method, road_number, category AS road_category,
       r.distance_m AS road_distance_m
FROM expansion_study JOIN station_land_cover USING (station_id) JOIN nearest_road r USING (station_id)
