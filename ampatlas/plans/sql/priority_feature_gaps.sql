SELECT feature, 100 * avg(v) AS network_pct, 100 * avg(v) FILTER (is_priority) AS priority_pct,
       priority_pct - network_pct AS gap_points
FROM (SELECT is_priority, COLUMNS('has_.*')
      FROM station_priorities JOIN station_amenities USING (station_id) JOIN station_supply USING (station_id))
UNPIVOT (v FOR feature IN (COLUMNS('has_.*')))
GROUP BY feature
