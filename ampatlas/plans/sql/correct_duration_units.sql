WITH votes AS (
    SELECT *, avg((abs(duration - elapsed_minutes) < abs(duration - elapsed_minutes / 60))::INTEGER)
                  FILTER (duration > 0) OVER (PARTITION BY party_id) AS nearer_minutes
    FROM plausible_sessions
), factors AS (
    SELECT *, CASE WHEN nearer_minutes > 0.5 THEN 60 ELSE 1 END AS factor FROM votes
)
SELECT record_id, station_id, party_id, if(factor = 60, 'minutes', 'hours') AS duration_unit,
       duration::DOUBLE / factor AS duration_hours, energy_kwh,
       (max_kw IS NULL OR 200 * factor * energy_kwh <= round(max_kw * 1000)::INTEGER * duration) IS TRUE AS plausible
FROM factors JOIN station_supply USING (station_id)
