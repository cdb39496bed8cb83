WITH busiest AS (
    SELECT station_id, count(*) AS n, count(DISTINCT user_id) AS users, sum(energy_kwh) AS kwh,
           CASE WHEN abs(kwh) % 200 = 50 THEN trunc(kwh * 0.01) ELSE round(kwh * 0.01) END AS tenths
    FROM plausible_sessions GROUP BY station_id ORDER BY n DESC, station_id LIMIT 10
)
SELECT printf('CS%03d', row_number() OVER (ORDER BY n DESC, station_id)) AS station_label, district, municipality,
       format('{:,}', n) AS sessions, format('{:,}', users) AS unique_users,
       format('{:,.1f}', tenths / 10) AS energy_mwh
FROM busiest JOIN station_supply USING (station_id)
