WITH names AS (
    SELECT unnest(['people_per_km2', 'stations_per_10k', 'evses_per_10k', 'kw_per_10k']) AS indicator
), numbers AS (
    SELECT TRY_CAST(COLUMNS(*) AS DOUBLE)
    FROM municipal_context WHERE lower(district) = 'coimbra'
)
SELECT indicator, count(v) AS municipalities, avg(v) AS mean_value, stddev_samp(v) AS deviation, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM names LEFT JOIN (FROM numbers UNPIVOT (v FOR indicator IN (COLUMNS(*)))) USING (indicator)
GROUP BY indicator
