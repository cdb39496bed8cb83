WITH districts AS (
    SELECT t.district, count(*) AS stations, sum(sessions)::BIGINT AS sessions, sum(energy_kwh) AS energy_kwh,
           count(*) FILTER (is_priority) AS priority_stations
    FROM territory_sensitivity t JOIN station_pressure USING (station_id) GROUP BY t.district
)
SELECT *, 100 * stations / nullif(sum(stations) OVER (), 0) AS station_pct,
       100 * sessions / nullif(sum(sessions) OVER (), 0) AS session_pct,
       100 * energy_kwh / nullif(sum(energy_kwh) OVER (), 0) AS energy_pct,
       100 * priority_stations / nullif(sum(priority_stations) OVER (), 0) AS priority_pct,
       priority_pct - station_pct AS priority_gap,
       sessions / stations AS sessions_per_station, energy_kwh / stations AS kwh_per_station
FROM districts
