SELECT pressure_class, count(station_id) AS stations,
       100 * stations / nullif(sum(stations) OVER (), 0) AS station_pct
FROM (SELECT unnest(['Baixa', 'Média', 'Alta', 'Muito Alta']) AS pressure_class)
LEFT JOIN station_pressure USING (pressure_class)
GROUP BY pressure_class
