SELECT *, station_id IN (SELECT station_id FROM plausible_sessions) AS used FROM station_supply
