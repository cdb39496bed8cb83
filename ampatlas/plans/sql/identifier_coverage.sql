SELECT start_year, count(*) AS sessions, count(user_id) AS sessions_with_user,
       count(DISTINCT station_id) AS stations, count(DISTINCT connector_id) AS connectors,
       count(DISTINCT user_id) AS users, count(DISTINCT evse_id) AS raw_evses,
       count(DISTINCT evse_estimated) AS estimated_evses
FROM plausible_sessions GROUP BY start_year
