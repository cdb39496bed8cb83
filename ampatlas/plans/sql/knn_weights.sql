-- Every station is measured against every other.
WITH ranked AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_m,
           row_number() OVER (PARTITION BY a.station_id ORDER BY distance_m, b.station_id)::INTEGER AS neighbour_rank
    FROM analysed_stations a JOIN analysed_stations b ON a.station_id <> b.station_id
)
SELECT station_id, neighbour_id, neighbour_rank, distance_m, 1 / count(*) OVER (PARTITION BY station_id) AS weight
FROM ranked WHERE neighbour_rank <= 13
