WITH buckets AS (
    SELECT *, unnest(['total', 'month', 'hour', 'day_of_week', 'week_part', 'hour_week_part']) AS profile,
           unnest(['all', strftime(start_time, '%Y-%m'), strftime(start_time, '%H'), strftime(start_time, '%w'),
                   week_part, strftime(start_time, '%H ') || week_part]) AS bucket
    FROM plausible_sessions WHERE in_window AND lower(district) NOT IN ('lisboa', 'porto')
)
SELECT profile, bucket, count(*) AS sessions, count(DISTINCT station_id) AS stations,
       count(DISTINCT user_id) AS users, count(DISTINCT start_date) AS observed_days,
       sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       median(s.energy_kwh::DOUBLE) AS median_kwh,
       sessions / observed_days AS sessions_per_day, sum(s.energy_kwh) / observed_days AS kwh_per_day
FROM buckets s GROUP BY profile, bucket
