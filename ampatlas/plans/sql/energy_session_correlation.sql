SELECT district, count(*) AS stations,
       CASE WHEN count(DISTINCT sessions) > 1 AND count(DISTINCT energy_kwh) > 1 THEN corr(sessions, energy_kwh)
       END AS correlation
FROM station_pressure WHERE energy_kwh IS NOT NULL GROUP BY district
