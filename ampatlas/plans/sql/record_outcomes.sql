-- The first cleaning rule that removes each raw record.
SELECT r.source_month, r.id_charging_station,
       CASE WHEN r.start_date_time IS NULL OR r.end_date_time IS NULL THEN 'missing_time'
            WHEN r.end_date_time < r.start_date_time + INTERVAL 2 MINUTE THEN 'too_short'
            WHEN r.end_date_time > r.start_date_time + INTERVAL 48 HOUR THEN 'too_long'
            WHEN coalesce(r.energia_total_periodo, 0) <= 0 THEN 'no_energy'
            WHEN f.record_id IS NULL THEN 'duplicate'
            WHEN f.valid_session = 0 THEN 'zero_value'
            WHEN m.record_id IS NULL THEN 'no_mainland_station'
            WHEN m.plausible THEN 'kept' ELSE 'implausible_energy'
       END AS outcome
FROM charge_sessions r
LEFT JOIN final_records f ON f.record_id = r.record_id LEFT JOIN mainland_sessions m ON m.record_id = r.record_id
