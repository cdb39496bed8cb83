WITH categories AS (
    SELECT unnest(['land_cover', 'road_category']) AS dimension, unnest([label_1, category]) AS category,
           lisa_class AS own
    FROM local_moran JOIN station_land_cover USING (station_id) JOIN nearest_road USING (station_id)
), cells AS (
    SELECT *, unnest(['High-High', 'Low-High', 'Low-Low', 'High-Low', 'Not significant']) AS lisa_class
    FROM categories WHERE category IS NOT NULL
)
SELECT dimension, category, lisa_class, count(*) FILTER (own = lisa_class) AS stations, count(*) AS category_total,
       100 * stations / category_total AS row_pct,
       coalesce(100 * stations / nullif(sum(stations) OVER (PARTITION BY dimension, lisa_class), 0), 0) AS column_pct
FROM cells GROUP BY dimension, category, lisa_class
