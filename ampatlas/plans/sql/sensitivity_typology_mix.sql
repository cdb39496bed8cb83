SELECT cluster, count(*) FILTER (e.is_priority) AS national_stations,
       count(*) FILTER (t.is_priority) AS without_metros_stations,
       100 * national_stations / nullif(sum(national_stations) OVER (), 0) AS national_pct,
       100 * without_metros_stations / nullif(sum(without_metros_stations) OVER (), 0) AS without_metros_pct,
       without_metros_pct - national_pct AS gap_points
FROM expansion_study e LEFT JOIN territory_sensitivity t USING (station_id) GROUP BY cluster
