WITH curve AS (
    SELECT 100 * cumulative_sessions AS reached, sum(sessions) OVER () AS total FROM demand_pareto_curve
), levels AS (
    SELECT unnest([50, 80]) AS level_pct,
           unnest([count(*) FILTER (reached <= 50 * total), count(*) FILTER (reached <= 80 * total)]) AS stations,
           count(*) AS total_stations
    FROM curve
)
SELECT *, 100 * stations / nullif(total_stations, 0) AS station_pct FROM levels
