SELECT d.*, u.* EXCLUDE (station_id), s.* EXCLUDE (station_id), sessions_per_evse, sessions_per_connector,
       kwh_per_kw, active_connector_rate, active_evse_rate, pressure_class, analysed
FROM station_demand d
JOIN station_usage_shares u USING (station_id) JOIN station_supply s USING (station_id)
JOIN station_pressure USING (station_id)
