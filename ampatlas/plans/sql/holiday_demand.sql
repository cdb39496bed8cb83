SELECT holiday_scope, count(*) AS sessions, count(DISTINCT station_id) AS stations,
       sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       median(s.energy_kwh::DOUBLE) AS median_kwh, sessions / sum(sessions) OVER () AS session_share
FROM holiday_sessions s WHERE in_window AND holiday = 1 GROUP BY holiday_scope
