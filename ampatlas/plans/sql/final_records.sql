-- The final record of each plausible session, with energy and duration put right.
SELECT *, id_charging_station AS station_id, start_date_time AS start_time, end_date_time AS end_time,
       date_trunc('month', start_date_time)::DATE AS start_month,
       source_month >= DATE '2023-02-01' AND source_month < DATE '2023-09-01' AS exchanged,
       CASE WHEN exchanged THEN total_duration ELSE total_energy END AS energy_kwh,
       CASE WHEN exchanged THEN total_energy ELSE total_duration END AS duration,
       ((0 IN (total_energy, total_duration)) IS NOT TRUE)::INTEGER AS valid_session
FROM charge_sessions
WHERE epoch_us(end_date_time) - epoch_us(start_date_time) BETWEEN 120e6 AND 172800e6 AND energia_total_periodo > 0
QUALIFY row_number() OVER (
    PARTITION BY source_month, start_date_time, coalesce('number ' || id_session, 'connector ' || connector_id)
    ORDER BY end_date_time DESC, record_id) = 1
