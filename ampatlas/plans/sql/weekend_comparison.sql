SELECT week_part, count(*) AS sessions, count(DISTINCT start_date) AS observed_days,
       sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       sessions / observed_days AS sessions_per_day, sum(s.energy_kwh) / observed_days AS kwh_per_day
FROM plausible_sessions s WHERE in_window GROUP BY week_part
