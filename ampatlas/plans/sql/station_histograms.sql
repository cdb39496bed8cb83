WITH measured AS (
    SELECT 'sessions' AS measure, sessions::DOUBLE AS v FROM station_demand
    UNION ALL SELECT 'log_sessions', ln(1 + sessions) FROM station_demand
    UNION ALL SELECT 'max_kw', max_kw FROM station_supply WHERE max_kw IS NOT NULL
), bins AS (
    SELECT measure, unnest(range(1, 51))::INTEGER AS bin, min(v) - 0.5 * (min(v) = max(v))::INTEGER AS low,
           coalesce(nullif(max(v) - min(v), 0), 1) / 50 AS width
    FROM measured GROUP BY measure
)
SELECT measure, bin, low + (bin - 1) * width AS lower_edge, low + bin * width AS upper_edge,
       count(*) FILTER ((v - low) / width + 1e-9 >= bin - 1 AND ((v - low) / width + 1e-9 < bin OR bin = 50))
           AS stations
FROM bins JOIN measured USING (measure)
GROUP BY measure, bin, low, width
