WITH served AS (
    SELECT municipality_code, d.municipality, d.district, population, people_per_km2,
           share_15_24, share_25_64, share_65_plus, count(station_id) AS stations,
           coalesce(sum(evses), 0)::BIGINT AS evses, coalesce(sum(connectors), 0)::BIGINT AS connectors,
           coalesce(sum(total_kw), 0) AS total_kw
    FROM municipal_demographics d LEFT JOIN station_supply USING (municipality_code)
    GROUP BY ALL
)
SELECT *,
       1e3 * stations / nullif(population, 0) AS stations_per_1k, 10 * stations_per_1k AS stations_per_10k,
       1e3 * evses / nullif(population, 0) AS evses_per_1k, 10 * evses_per_1k AS evses_per_10k,
       1e3 * connectors / nullif(population, 0) AS connectors_per_1k, 10 * connectors_per_1k AS connectors_per_10k,
       1e3 * total_kw / nullif(population, 0) AS kw_per_1k, 10 * kw_per_1k AS kw_per_10k
FROM served
