-- What the stream of monthly station demand must end up with.
WITH months AS (
    SELECT station_id, start_month, count(*) AS sessions, sum(energy_kwh)::DOUBLE AS energy_kwh,
           count(*) / nullif(evses, 0) AS sessions_per_evse
    FROM plausible_sessions GROUP BY station_id, start_month, evses
)
SELECT *,
       ['Baixa', 'Média', 'Alta', 'Muito Alta'][
           1 + len([cut FOR cut IN [50, 200, 500] IF sessions >= cut])] AS pressure_class
FROM months
