WITH visits AS (
    SELECT station_id, user_id, count(*) OVER (PARTITION BY station_id, user_id) AS own,
           start_date - lag(start_date) OVER (PARTITION BY station_id, user_id ORDER BY start_time) AS days
    FROM plausible_sessions WHERE user_id <> ''
)
SELECT station_id, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (own > 1) AS returning_users,
       avg((own > 1)::INTEGER) AS returning_session_share, max(own) / count(*) AS top_user_share,
       avg(days) AS mean_days_to_return, avg((days <= 7)::INTEGER) AS within_week_share
FROM visits GROUP BY station_id
