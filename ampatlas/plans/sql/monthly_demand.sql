SELECT start_month, count(*) AS sessions, count(DISTINCT station_id) AS stations,
       count(DISTINCT evse_id) AS raw_evses, count(DISTINCT connector_id) AS connectors,
       count(DISTINCT user_id) AS users, sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       median(s.energy_kwh::DOUBLE) AS median_kwh, avg(elapsed_minutes) AS mean_minutes,
       median(elapsed_minutes) AS median_minutes, sum(cost)::DOUBLE AS total_cost, avg(cost) AS mean_cost
FROM plausible_sessions s WHERE in_window GROUP BY start_month
