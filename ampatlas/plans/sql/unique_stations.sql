WITH gaps AS (
    SELECT station_id, asset_id, x, y,
           sqrt((x - avg(x) OVER station) ^ 2 + (y - avg(y) OVER station) ^ 2) AS gap
    FROM assign_territory WHERE x IS NOT NULL
    WINDOW station AS (PARTITION BY station_id)
), points AS (
    SELECT station_id, arg_min(x, asset_id) AS x, arg_min(y, asset_id) AS y
    FROM (FROM gaps QUALIFY gap <= min(gap) OVER (PARTITION BY station_id) + 1e-6)
    GROUP BY station_id
), places AS (
    SELECT station_id, max(municipality_code) AS municipality_code, max(municipality) AS municipality,
           max(district) AS district, max(COLUMNS('nuts_.'))
    FROM assign_territory WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT *, trim(nuts_1, ' ') IS NOT DISTINCT FROM 'Continente' AS mainland
FROM places LEFT JOIN points USING (station_id)
