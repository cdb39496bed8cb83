SELECT district, count(*) AS stations, count(*) FILTER (used) AS used_stations,
       stations - used_stations AS idle_stations, used_stations / stations AS used_share,
       floor(10000 * idle_stations / stations + 0.5) / 100 AS idle_pct, sum(evses)::BIGINT AS evses,
       sum(connectors)::BIGINT AS connectors, sum(s.total_kw) AS total_kw, avg(s.total_kw) AS mean_station_kw,
       sum(has_fast)::BIGINT AS fast_stations
FROM station_use s GROUP BY district
