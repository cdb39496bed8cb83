-- The clean sessions with their holidays.
WITH matches AS (
    SELECT record_id, ambito, first(designacao ORDER BY holiday_id, designacao NULLS LAST) AS name
    FROM plausible_sessions JOIN holidays ON holiday_date = start_date
    WHERE ambito = 'nacional' OR (ambito = 'municipal' AND dtmn = municipality_code)
    GROUP BY record_id, ambito
), scopes AS (
    SELECT record_id, max(ambito) AS holiday_scope, min(ambito) AS narrowest, arg_max(name, ambito) AS holiday_name
    FROM matches GROUP BY record_id
)
SELECT *, (holiday_scope IS NOT DISTINCT FROM 'nacional')::INTEGER AS national_holiday,
       (narrowest IS NOT DISTINCT FROM 'municipal')::INTEGER AS municipal_holiday,
       (holiday_scope IS NOT NULL)::INTEGER AS holiday,
       coalesce('feriado_' || holiday_scope, ['dia_util', 'fim_semana'][weekend + 1]) AS day_type
FROM plausible_sessions LEFT JOIN scopes USING (record_id)
