WITH census_rows AS (
    SELECT count(census_id) AS n FROM municipalities LEFT JOIN census_places USING (dtmn) GROUP BY dtmn
), counted (rule, violations) AS (
    SELECT 'session_required', count(*) FROM charge_sessions
    WHERE id_charging_station IS NULL OR start_date_time IS NULL OR end_date_time IS NULL
    UNION ALL SELECT 'session_station_known', count(id_charging_station)
    FROM charge_sessions ANTI JOIN asset_registry USING (id_charging_station)
    UNION ALL SELECT 'session_cdr_unique', count(*)
    FROM (SELECT 1 FROM charge_sessions GROUP BY cdr_id HAVING count(cdr_id) > 1)
    UNION ALL SELECT 'asset_required', count(*) FROM asset_registry
    WHERE id_charging_station IS NULL OR connector_uid IS NULL OR latitude IS NULL OR longitude IS NULL
    UNION ALL SELECT 'connector_unique', count(*)
    FROM (SELECT 1 FROM asset_registry GROUP BY connector_uid HAVING count(connector_uid) > 1)
    UNION ALL SELECT 'station_one_municipality', count(station_id)
    FROM (SELECT station_id FROM assign_territory GROUP BY station_id HAVING count(DISTINCT municipality_code) > 1)
    UNION ALL SELECT 'census_unique', count(*) FROM census_rows WHERE n > 1
    UNION ALL SELECT 'census_present', count(*) FROM census_rows WHERE n = 0
    UNION ALL SELECT 'holiday_unique', count(*)
    FROM (SELECT 1 FROM holidays GROUP BY holiday_date, ambito, dtmn HAVING count(*) > 1)
)
SELECT *, violations = 0 AS passed FROM counted
