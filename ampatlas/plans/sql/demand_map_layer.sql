SELECT station_id, district, x, y, total_kw, sessions, ln(1 + sessions) AS log_sessions,
       100 * sessions / max(sessions) OVER (PARTITION BY district) AS sessions_scaled,
       100 * total_kw / nullif(max(total_kw) OVER (PARTITION BY district), 0) AS kw_scaled
FROM station_supply LEFT JOIN station_demand USING (station_id)
