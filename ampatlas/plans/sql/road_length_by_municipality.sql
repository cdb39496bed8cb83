WITH lengths AS (
    SELECT dtmn, (t1 - t0) * segment_m / 1000 AS km, upper(road_number) AS number, lower(categoria) AS category
    FROM road_pieces JOIN roads USING (road_id)
)
SELECT dtmn AS municipality_code, municipio AS municipality, distrito AS district, sum(km) AS road_km,
       coalesce(sum(km) FILTER (regexp_matches(category, 'auto-?estrada') OR number[:1] = 'A'), 0) AS motorway_km,
       coalesce(sum(km) FILTER (number[:2] = 'IP'), 0) AS ip_km,
       coalesce(sum(km) FILTER (number[:2] = 'IC'), 0) AS ic_km, 100 * road_km / nullif(area_ha, 0) AS km_per_km2
FROM municipalities LEFT JOIN lengths USING (dtmn)
WHERE trim(nuts_1, ' ') = 'Continente'
GROUP BY dtmn, municipio, distrito, area_ha
