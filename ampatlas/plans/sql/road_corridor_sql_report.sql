-- Every station is measured against every segment.
WITH gaps AS (
    SELECT road_id, station_id, has_fast, total_kw,
           min(CASE WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
                    WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0 THEN sqrt((x - x2) ^ 2 + (y - y2) ^ 2)
                    ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
               END) AS gap
    FROM station_supply JOIN road_segments ON x IS NOT NULL GROUP BY ALL HAVING gap <= 100
), lengths AS (
    SELECT road_id, sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS metres FROM road_segments GROUP BY road_id
)
SELECT road_id, road_number, categoria AS category, coalesce(metres, 0) AS length_m, count(gap) AS stations,
       count(*) FILTER (has_fast = 1) AS fast_stations, sum(total_kw) AS total_kw, avg(gap) AS mean_distance_m
FROM roads LEFT JOIN lengths USING (road_id) LEFT JOIN gaps USING (road_id) GROUP BY ALL
