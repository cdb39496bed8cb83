SELECT record_id, station_id, municipality_code, district, evse_id, evse_estimated, connector_id, user_id,
       (user_id IS NOT NULL)::INTEGER AS has_user, start_time, end_time, energy_kwh, duration, cost,
       elapsed_minutes, abs(duration::DOUBLE - elapsed_minutes) AS duration_gap
FROM plausible_sessions
