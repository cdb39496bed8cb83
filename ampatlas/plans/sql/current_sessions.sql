-- What the stream of upserts must end up with.
SELECT record_id, source_month, id_session, station_id, connector_id, start_time, end_time,
       energy_kwh, duration, valid_session
FROM final_records
