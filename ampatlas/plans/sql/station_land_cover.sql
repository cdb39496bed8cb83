WITH tests AS (
    SELECT station_id, cover_id, (y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1) AS crosses,
           CASE WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
                WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0 THEN sqrt((x - x2) ^ 2 + (y - y2) ^ 2)
                ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
           END AS gap
    FROM station_supply
    JOIN land_cover_edges ON x BETWEEN west - 21 AND east + 21 AND y BETWEEN south - 21 AND north + 21
), candidates AS (
    SELECT station_id, cover_id, CASE WHEN count_if(crosses) % 2 = 1 THEN 0 ELSE min(gap) END AS distance_m,
           distance_m > min(distance_m) OVER (PARTITION BY station_id) + 1e-6 AS farther
    FROM tests GROUP BY station_id, cover_id
), best AS (
    SELECT *, CASE WHEN distance_m = 0 THEN 'cobertura' ELSE 'proximidade' END AS method
    FROM candidates WHERE distance_m <= 20
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m > 0, farther, cover_id) = 1
)
SELECT station_id, cover_id, method, distance_m, cos18n1_c AS code_1, cos18n1_l AS label_1, cos18n2_c AS code_2,
       cos18n2_l AS label_2, cos18n3_c AS code_3, cos18n3_l AS label_3, cos18n4_c AS code_4, cos18n4_l AS label_4
FROM station_supply LEFT JOIN best USING (station_id) LEFT JOIN land_cover USING (cover_id)
