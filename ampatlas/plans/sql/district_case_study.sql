SELECT municipality_code, m.municipality, population, stations, stations_per_10k,
       count(station_id) AS analysed_stations,
       count(*) FILTER (lisa_class = 'High-High') AS high_high,
       count(*) FILTER (lisa_class = 'High-Low') AS high_low,
       count(*) FILTER (lisa_class = 'Low-High') AS low_high,
       count(*) FILTER (lisa_class = 'Low-Low') AS low_low,
       count(*) FILTER (lisa_class = 'Not significant') AS not_significant,
       count(*) FILTER (is_priority) AS priority_stations,
       100 * priority_stations / nullif(sum(priority_stations) OVER (), 0) AS priority_pct,
       count(*) FILTER (label_1 = 'Territórios artificializados') AS artificial_stations,
       avg(r.distance_m) AS mean_road_m
FROM municipal_context m
LEFT JOIN station_priorities USING (municipality_code)
LEFT JOIN station_land_cover USING (station_id) LEFT JOIN nearest_road r USING (station_id)
WHERE lower(m.district) = 'coimbra'
GROUP BY municipality_code, m.municipality, population, stations, stations_per_10k
