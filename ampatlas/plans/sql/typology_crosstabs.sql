WITH categories AS (
    SELECT unnest(['lisa_class', 'land_cover', 'municipality']) AS dimension,
           unnest([lisa_class, label_1, municipality_code]) AS category, cluster AS own
    FROM expansion_study JOIN station_land_cover USING (station_id)
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT cluster) FROM station_typologies)) AS cluster
    FROM categories WHERE category IS NOT NULL
)
SELECT dimension, category, cluster, count(*) FILTER (own = cluster) AS stations, count(*) AS category_total,
       coalesce(100 * stations / nullif(sum(stations) OVER (PARTITION BY dimension, cluster), 0), 0) AS cluster_pct,
       100 * stations / category_total AS category_pct
FROM cells GROUP BY dimension, category, cluster
