SELECT municipality_code, municipality, count(*) AS stations, count(*) FILTER (used) AS used_stations,
       stations - used_stations AS idle_stations, sum(evses)::BIGINT AS evses,
       sum(connectors)::BIGINT AS connectors, sum(total_kw) AS total_kw
FROM station_use WHERE lower(district) = 'coimbra' GROUP BY municipality_code, municipality
