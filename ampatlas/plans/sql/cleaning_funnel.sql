SELECT 0 AS step_no, 'raw' AS step, count(*) AS records, count(DISTINCT id_charging_station) AS stations
FROM charge_sessions
UNION ALL SELECT 1, 'within_limits', count(*), count(DISTINCT id_charging_station)
FROM record_outcomes WHERE outcome NOT IN ('missing_time', 'too_short', 'too_long', 'no_energy')
UNION ALL SELECT 2, 'deduplicated', count(*), count(DISTINCT station_id) FROM final_records
UNION ALL SELECT 3, 'valid', count(*), count(DISTINCT station_id) FROM final_records WHERE valid_session = 1
UNION ALL SELECT 4, 'on_mainland', count(*), count(DISTINCT station_id) FROM mainland_sessions
UNION ALL SELECT 5, 'clean', count(*), count(DISTINCT station_id) FROM plausible_sessions
