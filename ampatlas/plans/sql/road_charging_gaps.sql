-- Every fast station is held against every segment.
WITH segments AS (
    SELECT *, sum(metres) OVER (PARTITION BY road_id, line_no ORDER BY segment_no) - metres AS begins
    FROM (SELECT *, sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS metres FROM road_segments) WHERE metres > 0
), chords AS (
    SELECT road_id, line_no, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / metres AS foot,
           sqrt(greatest(3000 ^ 2 - (x - x1) ^ 2 - (y - y1) ^ 2 + foot ^ 2, 0)) AS half,
           begins + greatest(foot - half, 0) AS a, begins + least(foot + half, metres) AS b
    FROM segments JOIN station_supply ON has_fast = 1 AND x + y IS NOT NULL
), events AS (
    SELECT road_id, line_no, unnest([a, b]) AS place, unnest([1, -1]) AS change FROM chords WHERE a < b
    UNION ALL
    SELECT road_id, line_no, unnest([0, sum(metres)]), 0 FROM segments GROUP BY road_id, line_no
), open_stretches AS (
    SELECT road_id, lead(place) OVER along - place AS gap FROM events
    WINDOW along AS (PARTITION BY road_id, line_no ORDER BY place)
    QUALIFY sum(change) OVER along = 0 AND gap > 1e-6
), lengths AS (
    SELECT road_id, sum(metres) AS metres FROM segments GROUP BY road_id
)
SELECT road_id, road_number, categoria AS category, coalesce(metres, 0) AS length_m, count(gap) AS gaps,
       coalesce(sum(gap), 0) AS unserved_m, coalesce(max(gap), 0) AS longest_gap_m
FROM roads LEFT JOIN lengths USING (road_id) LEFT JOIN open_stretches USING (road_id) GROUP BY ALL
