WITH categories AS (
    SELECT unnest(['parking_type', 'road_category', 'pressure_class', 'land_cover']) AS dimension,
           unnest([parking_type, category, pressure_class, label_1]) AS category,
           unnest([is_priority, is_priority, is_priority, lisa_class = 'High-High']) AS chosen
    FROM station_priorities
    JOIN station_amenities USING (station_id) JOIN nearest_road USING (station_id)
    JOIN station_pressure USING (station_id) JOIN station_land_cover USING (station_id)
)
SELECT dimension, category, count(*) AS network_stations, count(*) FILTER (chosen) AS subset_stations,
       100 * network_stations / nullif(sum(network_stations) OVER (PARTITION BY dimension), 0) AS network_pct,
       coalesce(100 * subset_stations / nullif(sum(subset_stations) OVER (PARTITION BY dimension), 0), 0) AS subset_pct,
       subset_pct - network_pct AS gap_points
FROM categories WHERE category IS NOT NULL GROUP BY dimension, category
