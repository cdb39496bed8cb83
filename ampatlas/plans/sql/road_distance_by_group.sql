WITH members AS (
    SELECT station_id, unnest(['network', lisa_class]) AS cohort FROM station_priorities
    UNION ALL SELECT station_id, 'priority' FROM station_priorities WHERE is_priority
), fenced AS (
    SELECT *, quantile_cont(distance_m, [0.25, 0.75]) OVER (PARTITION BY cohort) AS q,
           distance_m BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1]) AS usual
    FROM members JOIN nearest_road USING (station_id) WHERE distance_m IS NOT NULL
)
SELECT cohort, count(*) AS stations, avg(distance_m) AS mean_m, min(distance_m) AS min_m, q[1] AS q1_m,
       median(distance_m) AS median_m, q[2] AS q3_m, max(distance_m) AS max_m,
       min(distance_m) FILTER (usual) AS low_whisker_m, max(distance_m) FILTER (usual) AS high_whisker_m,
       count(*) FILTER (NOT usual) AS outliers
FROM fenced GROUP BY cohort, q
