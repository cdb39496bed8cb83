WITH metrics AS (
    SELECT district, unnest(['stations', 'sessions', 'energy_kwh', 'priority_stations']) AS metric,
           unnest([stations, sessions, energy_kwh, priority_stations]) AS metric_value
    FROM district_activity
)
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, district)::INTEGER AS district_rank,
       district, metric_value,
       100 * metric_value / nullif(sum(metric_value) OVER (PARTITION BY metric), 0) AS metric_pct
FROM metrics QUALIFY district_rank <= 5
