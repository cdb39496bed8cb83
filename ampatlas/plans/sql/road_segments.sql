-- Every segment of every road.
WITH lines AS (
    SELECT road_id, line_no, list_filter(line, lambda v: v.x IS NOT NULL AND v.y IS NOT NULL) AS line
    FROM (SELECT road_id, generate_subscripts(geom, 1) AS line_no, unnest(geom) AS line FROM roads)
), segments AS (
    SELECT road_id, line_no, generate_subscripts(line, 1) AS segment_no, unnest(line) AS a, unnest(line[2:]) AS b
    FROM lines
)
SELECT road_id, line_no, segment_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM segments WHERE b IS NOT NULL
