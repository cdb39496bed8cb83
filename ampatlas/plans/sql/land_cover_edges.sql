-- Every edge of every land-cover patch, with the bounding box of its feature.
WITH rings AS (
    SELECT cover_id, list_filter(ring, lambda v: v.x IS NOT NULL AND v.y IS NOT NULL) AS ring
    FROM (SELECT cover_id, unnest(flatten(geom)) AS ring FROM land_cover)
), edges AS (
    SELECT cover_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
)
SELECT cover_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
       min(a.x) OVER feature AS west, max(a.x) OVER feature AS east,
       min(a.y) OVER feature AS south, max(a.y) OVER feature AS north
FROM edges
WINDOW feature AS (PARTITION BY cover_id)
