WITH installed AS (
    FROM station_supply WHERE lower(district) NOT IN ('lisboa', 'porto')
)
SELECT count(*) AS sessions, sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       count(DISTINCT station_id) AS active_stations, count(DISTINCT connector_id) AS active_connectors,
       count(DISTINCT evse_estimated) AS active_evses, avg(daytime) AS daytime_share,
       avg(working_hours) AS working_hours_share, (SELECT count(*) FROM installed) AS installed_stations,
       (SELECT sum(total_kw) FROM installed) AS installed_kw,
       (SELECT count(*) FROM installed SEMI JOIN idle_stations USING (station_id)) AS idle_stations,
       (SELECT sum(evses)::BIGINT FROM installed) AS installed_evses,
       (SELECT sum(connectors)::BIGINT FROM installed) AS installed_connectors
FROM plausible_sessions s SEMI JOIN installed USING (station_id)
