WITH totals AS (
    SELECT count(*) AS stations, count(*) FILTER (has_dc = 1) AS dc_stations,
           count(*) FILTER (has_fast = 1) AS fast_stations, count(*) FILTER (used) AS used_stations,
           count(*) FILTER (NOT used) AS idle_stations, avg(used::INTEGER) AS used_share,
           1 - used_share AS idle_share,
           sum(s.evses) AS evses, sum(s.connectors) AS connectors, sum(s.total_kw) AS total_kw,
           avg(s.evses) AS mean_evses, avg(s.connectors) AS mean_connectors, avg(s.total_kw) AS mean_total_kw,
           avg(max_kw) AS mean_max_kw, avg(mean_kw) AS mean_connector_kw,
           count(*) FILTER (pressure_class = 'Baixa') AS pressure_low,
           count(*) FILTER (pressure_class = 'Média') AS pressure_medium,
           count(*) FILTER (pressure_class = 'Alta') AS pressure_high,
           count(*) FILTER (pressure_class = 'Muito Alta') AS pressure_very_high
    FROM station_use s LEFT JOIN (SELECT station_id, pressure_class FROM station_pressure) USING (station_id)
)
SELECT metric, metric_value
FROM (SELECT COLUMNS(*)::DOUBLE FROM totals) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
