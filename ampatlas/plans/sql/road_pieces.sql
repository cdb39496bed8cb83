-- The stretches of each road segment in each municipality, as fractions t0 to t1 of the segment.
WITH pairs AS (
    SELECT road_id, line_no, segment_no, dtmn, x1 AS sx, y1 AS sy, x2 - x1 AS dx, y2 - y1 AS dy
    FROM road_segments
    JOIN (SELECT DISTINCT dtmn, west, east, south, north FROM municipal_edges)
      ON least(x1, x2) <= east AND greatest(x1, x2) >= west AND least(y1, y2) <= north AND greatest(y1, y2) >= south
    WHERE x1 <> x2 OR y1 <> y2
), meetings AS (
    SELECT pairs.*, dx * (y2 - y1) - dy * (x2 - x1) AS turn, (x1 - sx) * dy - (y1 - sy) * dx AS aside,
           CASE WHEN aside = 0 THEN ((x1 - sx) * dx + (y1 - sy) * dy) / (dx * dx + dy * dy)
                WHEN turn <> 0 AND aside / turn BETWEEN 0 AND 1
                THEN ((x1 - sx) * (y2 - y1) - (y1 - sy) * (x2 - x1)) / turn
           END AS t
    FROM pairs JOIN municipal_edges USING (dtmn)
), cuts AS (
    SELECT road_id, line_no, segment_no, dtmn, sx, sy, dx, dy,
           list_sort(list_distinct(list(CASE WHEN t > 0 AND t < 1 THEN t END) || [0, 1])) AS ts
    FROM meetings GROUP BY ALL
), pieces AS (
    SELECT *, sx + dx * (t0 + t1) / 2 AS x, sy + dy * (t0 + t1) / 2 AS y, sqrt(dx * dx + dy * dy) AS segment_m
    FROM (SELECT * EXCLUDE (ts), unnest(ts[:-2]) AS t0, unnest(ts[2:]) AS t1 FROM cuts)
)
SELECT road_id, line_no, segment_no, dtmn, t0, t1, segment_m
FROM pieces JOIN municipal_edges USING (dtmn)
WHERE (t1 - t0) * segment_m > 1e-7
GROUP BY ALL
HAVING count_if((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
    OR min(CASE WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
                WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0 THEN sqrt((x - x2) ^ 2 + (y - y2) ^ 2)
                ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
           END) <= 1e-8
