WITH scenarios AS (
    SELECT *, unnest([85, 90, 95]) AS percentile_level,
           unnest(quantile_cont(sessions_per_evse, [0.85, 0.9, 0.95]) OVER ()) AS evse,
           unnest(quantile_cont(kwh_per_kw, [0.85, 0.9, 0.95]) OVER ()) AS kwh
    FROM station_priorities
), choices AS (
    SELECT *, lisa_class = 'High-High' AND sessions_per_evse >= evse * (1 - 1e-9) AND kwh_per_kw >= kwh * (1 - 1e-9)
                  AS chosen
    FROM scenarios
)
SELECT percentile_level, evse AS evse_threshold, kwh AS kwh_threshold,
       count(*) FILTER (chosen) AS priority_stations, 100 * priority_stations / count(*) AS priority_pct,
       count(*) FILTER (chosen AND is_priority) AS overlap,
       100 * overlap / nullif(priority_stations, 0) AS in_baseline_pct,
       100 * overlap / nullif(count(*) FILTER (is_priority), 0) AS baseline_kept_pct
FROM choices GROUP BY percentile_level, evse, kwh
