WITH served AS (
    SELECT municipality_code, d.municipality, d.district, population, people_per_km2,
           coalesce(stations, 0) AS stations, coalesce(evses, 0) AS evses,
           coalesce(connectors, 0) AS connectors, coalesce(total_kw, 0) AS total_kw
    FROM municipal_demographics d LEFT JOIN municipal_supply USING (municipality_code)
)
SELECT *,
       1e3 * stations / nullif(population, 0) AS stations_per_1k, 10 * stations_per_1k AS stations_per_10k,
       1e3 * evses / nullif(population, 0) AS evses_per_1k, 10 * evses_per_1k AS evses_per_10k,
       1e3 * connectors / nullif(population, 0) AS connectors_per_1k, 10 * connectors_per_1k AS connectors_per_10k,
       1e3 * total_kw / nullif(population, 0) AS kw_per_1k, 10 * kw_per_1k AS kw_per_10k
FROM served
