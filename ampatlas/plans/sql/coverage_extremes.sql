SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY direction * p.stations / population, municipality_code)::INTEGER
           AS coverage_rank,
       municipality_code, p.municipality, p.district, p.stations, stations_per_10k, evses_per_10k, kw_per_10k,
       stations_per_km
FROM (SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction FROM population_coverage) p
JOIN road_coverage USING (municipality_code)
WHERE stations_per_10k IS NOT NULL
QUALIFY coverage_rank <= 20
