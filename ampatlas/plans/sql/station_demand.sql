SELECT station_id, count(*) AS sessions, count(DISTINCT connector_id) AS active_connectors,
       count(DISTINCT evse_estimated) AS active_evses, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (start_year = 2023) AS users_2023,
       count(DISTINCT user_id) FILTER (start_year = 2024) AS users_2024,
       sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       median(s.energy_kwh::DOUBLE) AS median_kwh, avg(elapsed_minutes) AS mean_minutes,
       median(elapsed_minutes) AS median_minutes, sum(cost)::DOUBLE AS total_cost, avg(cost) AS mean_cost,
       count(DISTINCT start_month) AS active_months, min(start_time) AS first_start, max(start_time) AS last_start,
       sessions / active_months AS sessions_per_month, sum(s.energy_kwh) / active_months AS kwh_per_month,
       sum(s.energy_kwh) / sessions AS kwh_per_session, sessions / nullif(users, 0) AS sessions_per_user,
       sum(s.energy_kwh) / nullif(users, 0) AS kwh_per_user
FROM plausible_sessions s GROUP BY station_id
