SELECT start_hour, week_part, count(*) AS sessions, count(DISTINCT start_date) AS observed_days,
       sum(s.energy_kwh)::DOUBLE AS energy_kwh,
       sessions / observed_days AS sessions_per_day, sum(s.energy_kwh) / observed_days AS kwh_per_day,
       sessions / sum(sessions) OVER (PARTITION BY week_part) AS session_share,
       row_number() OVER (PARTITION BY week_part ORDER BY sessions_per_day DESC, start_hour) = 1 AS is_peak
FROM plausible_sessions s WHERE in_window GROUP BY start_hour, week_part
