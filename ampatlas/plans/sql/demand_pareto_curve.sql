SELECT row_number() OVER busiest AS station_rank, printf('CS%03d', station_rank) AS station_label, sessions,
       sessions / sum(sessions) OVER () AS session_share, (sum(sessions) OVER busiest)::BIGINT AS cumulative_sessions,
       cumulative_sessions / sum(sessions) OVER () AS cumulative_share
FROM station_demand
WINDOW busiest AS (ORDER BY sessions DESC, station_id)
