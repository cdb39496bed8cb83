SELECT record_id, source_month, start_month, station_id, connector_id, start_time, end_time,
       energy_kwh, duration, valid_session
FROM final_records
