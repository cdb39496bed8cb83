SELECT start_hour,
       count(*) AS all_sessions, sum(s.energy_kwh)::DOUBLE AS all_kwh, avg(s.energy_kwh) AS all_mean_kwh,
       count(*) FILTER (in_window) AS sessions, count(DISTINCT start_date) FILTER (in_window) AS observed_days,
       (sum(s.energy_kwh) FILTER (in_window))::DOUBLE AS energy_kwh, avg(s.energy_kwh) FILTER (in_window) AS mean_kwh,
       sessions / nullif(observed_days, 0) AS sessions_per_day,
       sum(s.energy_kwh) FILTER (in_window) / nullif(observed_days, 0) AS kwh_per_day,
       sessions > 0 AND row_number() OVER (ORDER BY sessions_per_day DESC NULLS LAST, start_hour) = 1 AS is_peak
FROM plausible_sessions s GROUP BY start_hour
