SELECT 'assign_territory' AS stage, count(*) AS row_count, count(DISTINCT station_id) AS stations FROM assign_territory
UNION ALL SELECT 'clean_session_months', count(*), count(DISTINCT station_id) FROM final_records
UNION ALL SELECT 'clean_sessions', count(*), count(DISTINCT station_id) FROM plausible_sessions
UNION ALL SELECT 'session_calendar', count(*), NULL FROM plausible_sessions
UNION ALL SELECT 'population_coverage', count(*), NULL FROM municipal_demographics
UNION ALL SELECT unnest(['station_supply', 'station_land_cover', 'nearest_road']), count(*), count(*)
FROM station_supply
UNION ALL SELECT 'station_pressure', count(*), count(*) FROM station_pressure
UNION ALL SELECT unnest(['station_typologies', 'expansion_study', 'station_context']), count(*), count(*)
FROM analysed_stations
