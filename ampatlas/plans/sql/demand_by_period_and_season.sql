SELECT dimension, bucket, count(*) AS sessions,
       sum(s.energy_kwh)::DOUBLE AS energy_kwh, avg(s.energy_kwh) AS mean_kwh,
       median(s.energy_kwh::DOUBLE) AS median_kwh,
       sessions / sum(sessions) OVER (PARTITION BY dimension) AS session_share
FROM plausible_sessions UNPIVOT (bucket FOR dimension IN (day_period, season)) s
WHERE in_window GROUP BY dimension, bucket
