SELECT CASE WHEN used THEN 'Com procura' ELSE 'Sem procura' END AS cohort, count(*) AS stations,
       avg(evses) AS mean_evses, avg(connectors) AS mean_connectors, avg(total_kw) AS mean_total_kw,
       avg(max_kw) AS mean_max_kw, avg(has_dc) AS dc_share, avg(has_fast) AS fast_share
FROM station_use GROUP BY used
