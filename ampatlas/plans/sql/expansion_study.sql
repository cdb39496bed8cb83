SELECT station_id, a.municipality_code, a.municipality, a.district, cluster, quadrant, p_value, significant,
       l.lisa_class, sessions_per_month, a.sessions_per_evse, a.kwh_per_kw, total_kw, is_priority
FROM analysed_stations a
JOIN local_moran l USING (station_id) JOIN station_priorities USING (station_id)
JOIN station_typologies USING (station_id)
