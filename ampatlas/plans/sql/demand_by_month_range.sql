-- Every range of months is counted afresh from the sessions.
WITH months AS (SELECT DISTINCT start_month AS month FROM plausible_sessions)
SELECT a.month AS first_month, b.month AS last_month, count(*) AS sessions, sum(energy_kwh)::DOUBLE AS energy_kwh,
       sum(cost)::DOUBLE AS total_cost, count(DISTINCT station_id) AS stations,
       count(DISTINCT connector_id) AS connectors, count(DISTINCT user_id) AS users
FROM plausible_sessions JOIN months a ON a.month <= start_month JOIN months b ON b.month >= start_month
GROUP BY a.month, b.month
