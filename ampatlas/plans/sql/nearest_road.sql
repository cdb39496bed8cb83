-- Every station is measured against every segment.
WITH gaps AS (
    SELECT station_id, road_id,
           CASE WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
                WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0 THEN sqrt((x - x2) ^ 2 + (y - y2) ^ 2)
                ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
           END AS gap
    FROM station_supply JOIN road_segments ON x IS NOT NULL
), nearest AS (
    SELECT station_id, road_id, min(gap) AS distance FROM gaps GROUP BY station_id, road_id
    QUALIFY distance <= min(distance) OVER (PARTITION BY station_id) + 1e-6
), best AS (
    SELECT station_id, min(n.road_id) AS road_id, arg_min(distance, n.road_id) AS distance_m
    FROM nearest n GROUP BY station_id
)
SELECT station_id, road_id, distance_m, road_number, categoria AS category, estado AS road_state,
       gestao AS road_operator, n_vias AS lanes
FROM station_supply LEFT JOIN best USING (station_id) LEFT JOIN roads USING (road_id)
