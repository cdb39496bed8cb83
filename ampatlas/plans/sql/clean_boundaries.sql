WITH polygons AS (
    SELECT dtmn, generate_subscripts(geom, 1)::INTEGER AS polygon_no, unnest(geom) AS polygon FROM municipalities
), rings AS (
    SELECT dtmn, polygon_no, generate_subscripts(polygon, 1)::INTEGER AS ring_no, unnest(polygon) AS ring FROM polygons
), corners AS (
    SELECT * FROM (SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS place, unnest(ring) AS v FROM rings)
    WHERE v.x IS NOT NULL AND v.y IS NOT NULL
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY dtmn, polygon_no, ring_no ORDER BY place)
), paths AS (
    SELECT dtmn, polygon_no, ring_no, list(v ORDER BY place) AS path
    FROM corners GROUP BY ALL HAVING count(DISTINCT v) >= 3
), closed AS (
    SELECT *, CASE WHEN path[1] = path[-1] THEN path ELSE path || path[:1] END AS ring
    FROM paths QUALIFY min(ring_no) OVER (PARTITION BY dtmn, polygon_no) = 1
)
SELECT dtmn AS municipality_code, polygon_no, ring_no, len(ring)::INTEGER AS vertices, ring FROM closed
