WITH areas AS (
    SELECT *, unnest(['district', 'municipality']) AS area_level, unnest([district, municipality_code]) AS area
    FROM station_priorities
)
SELECT area_level, area, count(*) AS stations, count(*) FILTER (lisa_class = 'High-High') AS hotspots,
       count(*) FILTER (is_priority) AS priority_stations,
       100 * hotspots / (SELECT nullif(count(*), 0) FROM station_priorities WHERE lisa_class = 'High-High')
           AS hotspot_pct,
       100 * priority_stations / (SELECT nullif(count(*), 0) FROM station_priorities WHERE is_priority)
           AS priority_pct
FROM areas WHERE area IS NOT NULL GROUP BY area_level, area
