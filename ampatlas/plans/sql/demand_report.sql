SELECT count(*) AS sessions, sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       count(DISTINCT station_id) AS active_stations, count(DISTINCT connector_id) AS active_connectors,
       count(DISTINCT evse_estimated) AS active_evses, avg(daytime) AS daytime_share,
       avg(working_hours) AS working_hours_share, (SELECT count(*) FROM station_supply) AS installed_stations,
       (SELECT sum(total_kw) FROM station_supply) AS installed_kw,
       (SELECT count(*) FROM idle_stations) AS idle_stations,
       (SELECT count(DISTINCT evse_uid) FROM mainland_assets) AS installed_evses,
       (SELECT count(DISTINCT connector_uid) FROM mainland_assets) AS installed_connectors
FROM plausible_sessions s
