WITH dated AS (
    SELECT *, start_month = min(start_month) OVER (PARTITION BY station_id) AS new_station,
           start_month = min(start_month) OVER (PARTITION BY connector_id) AS new_connector,
           start_month = min(start_month) OVER (PARTITION BY user_id) AS new_user
    FROM plausible_sessions
)
SELECT start_month, count(DISTINCT station_id) AS stations, count(DISTINCT connector_id) AS connectors,
       count(DISTINCT user_id) AS users, count(DISTINCT station_id) FILTER (new_station) AS new_stations,
       count(DISTINCT connector_id) FILTER (new_connector) AS new_connectors,
       count(DISTINCT user_id) FILTER (new_user) AS new_users
FROM dated GROUP BY start_month
