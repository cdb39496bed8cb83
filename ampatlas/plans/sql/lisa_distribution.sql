SELECT lisa_class, count(station_id) AS stations, 100 * stations / nullif(sum(stations) OVER (), 0) AS station_pct
FROM (SELECT unnest(['High-High', 'Low-High', 'Low-Low', 'High-Low', 'Not significant']) AS lisa_class)
LEFT JOIN local_moran USING (lisa_class)
GROUP BY lisa_class
