SELECT municipality_code, municipality, district, count(*) AS stations, sum(sessions)::BIGINT AS sessions,
       sum(energy_kwh) AS energy_kwh, avg(sessions_per_month) AS mean_sessions_per_month
FROM station_pressure GROUP BY municipality_code, municipality, district
