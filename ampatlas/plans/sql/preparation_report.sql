SELECT count(*) AS sessions, (SELECT count(*) FROM station_demand) AS demand_stations,
       (SELECT count(*) FROM station_supply) AS installed_stations,
       (SELECT count(*) FROM station_pressure) AS feature_stations,
       (SELECT count(*) FROM idle_stations) AS idle_stations,
       min(start_time) AS first_start, max(start_time) AS last_start, count(DISTINCT start_month) AS active_months,
       count(DISTINCT evse_id) AS raw_evses, count(DISTINCT evse_estimated) AS estimated_evses,
       count(DISTINCT connector_id) AS connectors, count(DISTINCT user_id) AS users
FROM plausible_sessions
