SELECT indicator, median(v) AS network_median, median(v) FILTER (is_priority) AS priority_median,
       priority_median / nullif(network_median, 0) AS ratio
FROM (SELECT a.*, is_priority FROM analysed_stations a JOIN station_priorities USING (station_id))
UNPIVOT (v FOR indicator IN (sessions_per_month, kwh_per_month, sessions_per_evse, kwh_per_kw, total_kw, evses))
GROUP BY indicator
