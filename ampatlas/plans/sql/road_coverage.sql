WITH served AS (
    SELECT municipality_code, r.municipality, r.district,
           coalesce(stations, 0) AS stations, coalesce(evses, 0) AS evses,
           coalesce(connectors, 0) AS connectors, coalesce(total_kw, 0) AS total_kw,
           road_km, motorway_km, ip_km, ic_km
    FROM road_length_by_municipality r LEFT JOIN municipal_supply USING (municipality_code)
)
SELECT *, stations / road_km AS stations_per_km, evses / road_km AS evses_per_km, total_kw / road_km AS kw_per_km
FROM served
