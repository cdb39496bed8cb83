WITH typed AS (
    SELECT e.*, mean_minutes, has_dc, coalesce(lower(e.district) NOT IN ('lisboa', 'porto'), false)::INTEGER AS rural
    FROM expansion_study e JOIN station_demand USING (station_id) JOIN station_supply USING (station_id)
)
SELECT cluster, count(*) AS stations, count(*) FILTER (lisa_class = 'High-High') AS hotspots,
       count(*) FILTER (is_priority) AS priority_stations,
       100 * stations / nullif(sum(stations) OVER (), 0) AS station_pct,
       100 * hotspots / nullif(sum(hotspots) OVER (), 0) AS hotspot_pct,
       100 * priority_stations / nullif(sum(priority_stations) OVER (), 0) AS priority_pct,
       100 * priority_stations / stations AS priority_rate_pct,
       100 * sum(rural) / nullif(sum(sum(rural)) OVER (), 0) AS non_metro_pct,
       avg(sessions_per_month) AS mean_sessions_per_month, avg(mean_minutes) AS mean_minutes, avg(has_dc) AS dc_share
FROM typed GROUP BY cluster
