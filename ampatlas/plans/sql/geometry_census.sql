WITH shapes AS (
    SELECT 'asset_registry' AS layer, 'point' AS kind,
           CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 50 THEN 1 END AS parts, parts AS n
    FROM asset_registry
    UNION ALL SELECT 'roads', 'line', len(geom), len(flatten(geom)) FROM roads
    UNION ALL SELECT 'municipalities', 'polygon', len(geom), len(flatten(flatten(geom))) FROM municipalities
    UNION ALL SELECT 'land_cover', 'polygon', len(geom), len(flatten(flatten(geom))) FROM land_cover
)
SELECT layer,
       CASE WHEN parts IS NULL THEN 'null' WHEN parts = 0 THEN 'empty' WHEN parts = 1 THEN kind ELSE 'multi' || kind
       END AS geometry_type,
       CASE WHEN parts IS NOT NULL THEN 3763 END AS srid, count(*) AS features, coalesce(sum(n), 0)::BIGINT AS vertices
FROM shapes GROUP BY ALL
