WITH names AS (
    SELECT unnest(['sessions_per_month', 'kwh_per_month', 'sessions_per_evse', 'kwh_per_kw', 'evses', 'connectors',
                   'total_kw', 'max_kw', 'has_dc', 'has_fast']) AS indicator
), numbers AS (
    SELECT TRY_CAST(COLUMNS(*) AS DOUBLE)
    FROM station_pressure SEMI JOIN (FROM station_priorities WHERE is_priority) USING (station_id)
)
SELECT indicator, count(v) AS stations, avg(v) AS mean_value, stddev_samp(v) AS deviation, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, median(v) AS median_value, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM names LEFT JOIN (FROM numbers UNPIVOT (v FOR indicator IN (COLUMNS(*)))) USING (indicator)
GROUP BY indicator
