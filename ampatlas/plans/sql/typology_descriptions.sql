WITH centres AS (
    SELECT cluster, count(*) AS stations, avg(COLUMNS('z_.*')) FROM station_typologies GROUP BY cluster
)
SELECT *, coalesce(list_aggregate(list_where(
           ['low demand', 'high demand', 'short sessions', 'long sessions',
            'used outside working hours', 'used in working hours', 'AC', 'DC'],
           flatten([[z < -0.5, z > 0.5] FOR z IN [z_demand, z_minutes, z_working, z_dc]])
       ), 'string_agg', ', '), 'average') AS description
FROM centres
