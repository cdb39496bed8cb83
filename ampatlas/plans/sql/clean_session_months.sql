SELECT record_id, source_month, id_session, station_id, connector_id, start_time, end_time,
       total_energy, total_duration, total_cost_excl_vat, energia_total_periodo
FROM final_records
