SELECT day_type,
       CASE day_type WHEN 'dia_util' THEN 'Weekday' WHEN 'fim_semana' THEN 'Weekend'
                     WHEN 'feriado_nacional' THEN 'National holiday' ELSE 'Municipal holiday' END AS label,
       count(*) AS sessions, count(DISTINCT station_id) AS stations,
       sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       median(s.energy_kwh::DOUBLE) AS median_kwh, sessions / sum(sessions) OVER () AS session_share
FROM holiday_sessions s WHERE in_window GROUP BY day_type
