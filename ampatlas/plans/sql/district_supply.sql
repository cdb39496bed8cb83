SELECT district, count(*) AS stations, sum(has_dc)::BIGINT AS dc_stations, sum(has_fast)::BIGINT AS fast_stations,
       sum(s.evses)::BIGINT AS evses, sum(s.connectors)::BIGINT AS connectors, sum(s.total_kw) AS total_kw,
       avg(s.evses) AS mean_evses, avg(s.connectors) AS mean_connectors, avg(s.total_kw) AS mean_total_kw,
       avg(max_kw) AS mean_max_kw, avg(mean_kw) AS mean_connector_kw
FROM station_supply s GROUP BY district
