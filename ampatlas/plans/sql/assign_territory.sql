WITH tests AS (
    SELECT asset_id, dtmn, (y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1) AS crosses,
           CASE WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
                WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0 THEN sqrt((x - x2) ^ 2 + (y - y2) ^ 2)
                ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
           END AS gap
    FROM registry_points
    JOIN municipal_edges ON x BETWEEN west - 6 AND east + 6 AND y BETWEEN south - 6 AND north + 6
), candidates AS (
    SELECT asset_id, dtmn, min(gap) AS distance, count_if(crosses) % 2 = 1 AND distance > 0 AS inside,
           distance > min(distance) OVER (PARTITION BY asset_id) + 1e-6 AS farther
    FROM tests GROUP BY asset_id, dtmn
), best AS (
    SELECT asset_id, dtmn, CASE WHEN inside THEN 'within' ELSE 'snapped' END AS method
    FROM candidates WHERE inside OR distance <= 5
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY inside DESC, farther AND NOT inside, dtmn) = 1
)
SELECT asset_id, id_charging_station AS station_id, x, y, method, dtmn AS municipality_code,
       municipio AS municipality, distrito AS district, nuts_3, nuts_2, nuts_1
FROM asset_registry
LEFT JOIN registry_points USING (asset_id) LEFT JOIN best USING (asset_id) LEFT JOIN municipalities USING (dtmn)
