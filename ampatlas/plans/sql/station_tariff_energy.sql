SELECT station_id, sum(energy_kwh)::DOUBLE AS energy_kwh, sum(energia_ponta)::DOUBLE AS peak_kwh,
       sum(energia_cheias)::DOUBLE AS shoulder_kwh, sum(energia_vazio)::DOUBLE AS off_peak_kwh
FROM plausible_sessions GROUP BY station_id
