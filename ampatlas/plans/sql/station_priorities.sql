SELECT station_id, municipality_code, municipality, district, lisa_class, sessions_per_evse, kwh_per_kw,
       quantile_cont(sessions_per_evse, 0.9) OVER () AS evse_threshold,
       quantile_cont(kwh_per_kw, 0.9) OVER () AS kwh_threshold,
       sessions_per_evse + 1e-9 * abs(evse_threshold) >= evse_threshold AS passes_evse,
       kwh_per_kw + 1e-9 * abs(kwh_threshold) >= kwh_threshold AS passes_kwh,
       passes_evse AND passes_kwh AND lisa_class = 'High-High' AS is_priority
FROM analysed_stations JOIN local_moran USING (station_id)
